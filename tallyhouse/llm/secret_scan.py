"""Finding credentials, and telling by their spread which are real, with built-in functions only.

Patterns find candidates, and each is known from then on only by its hash. A value that turns up
in many repositories of many owners is an example copied from some manual. One that stays with
few owners and looks random is probably live, however often those owners use it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count,
    expr,
    floor,
    length,
    lit,
    log2,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.execution import materialize
from tallyhouse.llm.corpus import (
    drop_null_doc_ids,
    joined_pieces,
    extract_matches,
    extract_text_between_ranges,
    text_or_empty,
    apply_text_edits,
)
from tallyhouse.operators.lookup import join_lookup

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretPattern:
    """A pattern for a secret `value`, and for the `lead` that must come before it.

    The value needs `min_length` characters and `min_switches` changes between letter and digit.
    Matches of a base kind are always reported, and those of other kinds only if they are live.
    """

    name: str
    value: str
    min_length: int
    lead: str = ""
    min_switches: int = 0
    is_base: bool = False

    @property
    def pattern(self) -> str:
        return self.lead + self.value


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        is_base=True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_length=16, is_base=True),
    SecretPattern("hex", r"[0-9a-f]{32,}", min_length=32, is_base=True),
    SecretPattern("login", r"[^\s/@]++(?=@)", min_length=8, lead=r"://[^\s/:@]++:"),
    SecretPattern(
        "opaque", r"[A-Za-z0-9+/_-]{20,}={0,2}", min_length=20, min_switches=4
    ),
)

# What authors of manuals write where the reader's own secret belongs.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|change_?me|placeholder|your|dummy|redacted|xxxx|12345678"
)
_MIN_BITS_PER_CHARACTER = 2.7
# A substring is found by walking from the start, so texts are first cut into pieces of this length.
_CHUNK_LENGTH = 256


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    kinds: Sequence[SecretPattern] = SECRET_PATTERNS,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """List the candidate secrets in the `text` of all documents, and judge each by its spread.

    `repository` and `owner` name columns; null is one owner or repository like any other. A row
    has `doc_id`, `kind`, `kind_rank`, `is_base`, the value's `start` and `stop` (code points from
    0, without `stop`), `secret_hash`, `n_repositories`, `n_owners`, `verdict` and `is_reported`.
    The whole match, with a lead such as `token=`, runs from `match_start` to the same `stop`.
    The verdict is `example` from both given counts on, else `live` if the value looks random, else
    `placeholder`. Spans of base kinds are reported, and live ones that lie in no base span.

    Texts of any length are searched whole. Null and empty ones have no rows, and a repeated
    document counts once. Matches of two kinds at one place have a row each. An empty table has no
    findings.
    """
    candidates = materialize(_find_candidates(docs, repository, owner, kinds))
    spread = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    is_copied = (
        f"n_owners >= {example_owners} AND n_repositories >= {example_repositories}"
    )
    verdict = when(expr(is_copied), EXAMPLE).when(col("looks_live"), LIVE)
    so_far = Window.partitionBy("doc_id").orderBy("start")
    base_reach = expr("max(IF(is_base, stop, 0))").over(so_far)
    is_added = (col("verdict") == LIVE) & (col("stop") > base_reach)
    return (
        join_lookup(candidates.drop("repository", "owner"), spread, ["secret_hash"])
        .withColumn("verdict", verdict.otherwise(PLACEHOLDER))
        .withColumn("is_reported", col("is_base") | is_added)
        .drop("looks_live")
        .distinct()
    )


def redact(docs: DataFrame, findings: DataFrame, mask: str = MASK) -> DataFrame:
    """Put `mask` in place of the given findings in `text`, one for spans that overlap.

    The work is linear in a text's length, however many findings it has. Texts without any, null
    ones included, stay as they are, and so does every other column but `n_chars`.
    """

    def characters(pieces: Column, start: Column, stop: Column) -> Column:
        first, last = (
            floor(place / _CHUNK_LENGTH).cast("int") for place in (start, stop)
        )
        around = joined_pieces(pieces, first, last + 1)
        return substring(around, start % _CHUNK_LENGTH + 1, stop - start)

    def masked(text: Column, spans: Column) -> Column:
        pieces = extract_matches(text, f"(?s).{{1,{_CHUNK_LENGTH}}}")
        return array_join(
            extract_text_between_ranges(spans, length(text), pieces, characters), mask
        )

    return apply_text_edits(docs, findings, masked)


def _find_candidates(
    docs: DataFrame, repository: str, owner: str, kinds: Sequence[SecretPattern]
) -> DataFrame:
    """Find all matches in one pass. Each one's place is the sum of the lengths before it."""
    origin = ["doc_id", "repository", "owner", "text_hash"]
    matched = drop_null_doc_ids(docs).select(
        "doc_id",
        col(repository).alias("repository"),
        col(owner).alias("owner"),
        xxhash64("text").alias("text_hash"),
        "text",
        *(
            extract_matches(text_or_empty(), k.pattern).alias(f"matches_{n}")
            for n, k in enumerate(kinds)
        ),
    )
    found = concat(
        *(_extract_matches_with_offsets(kind, rank) for rank, kind in enumerate(kinds))
    )
    value = col("match.value")
    hashed = (
        matched.select(*origin, found.alias("found"))
        .select(*origin, posexplode_outer("found").alias("number", "match"))
        .filter("match.length IS NOT NULL")
        .select(
            *origin,
            "number",
            "match.*",
            sha2(value, 256).alias("secret_hash"),
            _is_likely_secret(value).alias("looks_live"),
        )
        .drop("value")
        .distinct()
    )
    in_text = Window.partitionBy(*origin, "kind_rank").orderBy("number")
    return (
        hashed.withColumn("stop", F.sum("advance").over(in_text).cast("int"))
        .withColumn("start", expr("stop - length"))
        .withColumn("match_start", expr("stop - match_length"))
        .filter("qualifies")
        .drop("text_hash", "number", "advance", "length", "match_length", "qualifies")
    )


def _extract_matches_with_offsets(kind: SecretPattern, rank: int) -> Column:
    """Describe each match of a kind, and how far it ends after the previous one."""

    def describe(match: Column, gap: Column) -> Column:
        value = regexp_replace(match, rf"\A{kind.lead}", "")
        switches = regexp_count(value, lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"))
        qualifies = (length(value) >= kind.min_length) & (switches >= kind.min_switches)
        return struct(
            lit(kind.name).alias("kind"),
            lit(rank).alias("kind_rank"),
            lit(kind.is_base).alias("is_base"),
            (length(gap) + length(match)).alias("advance"),
            length(value).alias("length"),
            length(match).alias("match_length"),
            value.alias("value"),
            qualifies.alias("qualifies"),
        )

    matches = col(f"matches_{rank}")
    described = zip_with(matches, split("text", kind.pattern), describe)
    return when(size(matches) > 0, described).otherwise(array())


def _is_likely_secret(value: Column) -> Column:
    def share(character: Column) -> Column:
        return 1 - try_divide(length(replace(value, character)), length(value))

    shares = transform(array_distinct(split(value, "")), share)
    entropy = aggregate(shares, lit(0.0), lambda bits, p: bits - p * log2(p))
    return (entropy >= _MIN_BITS_PER_CHARACTER) & ~value.rlike(_PLACEHOLDER_PATTERN)
