"""Weighted source mixing into shards of fixed-length blocks, using only built-in Spark functions.

1. Each source's documents are shuffled, concatenated into a token stream and split into blocks.
2. A source is sampled for every slot of every shard. Sampling is multinomial, conditioned on each
   source meeting its quota exactly, which is equivalent to sampling without replacement.
3. A source's n-th slot takes the n-th block of a pseudorandom permutation of its blocks, with a
   new permutation for each epoch.
4. Slots are joined to blocks by index.

Planning uses only token counts, and all randomness is hash-based, so results are deterministic
regardless of input partitioning. Only `MixPlan.blocks` shuffles text between partitions. Tokens
are delimited by ASCII whitespace.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.execution import materialize, materialize_as_table
from tallyhouse.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    drop_null_doc_ids,
    extract_matches,
    text_or_empty,
)
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.running import (
    running_row_number,
    running_sum,
    with_window_columns,
)

# Pack each source in 2 ** 12 hash buckets so that no task processes an entire large source.
_HASH_BUCKET_BITS = 12
_DRAWS_PER_ROW = 4096
_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixPlan:
    """A sampling and packing plan for a data mix.

    `sizes` has one row per document and `targets` has one per source. `pieces` maps each `shard`
    and `slot` to its token spans: `length` tokens starting at `doc_offset` in `doc_id`, placed at
    `block_offset`.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and the tokens `taken`."""
        tokens_used = self.pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        targets = self.targets.select("source_key", "source_size", "target")
        return (
            join_lookup(self.sizes, targets, ["source_key"])
            .join(tokens_used, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "source",
            )
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return `shard`, `slot`, `source`, `epoch`, `n_tokens`, `doc_ids` and `text` per block.

        Tokens are separated by spaces and documents by newlines. Only a source's last block in
        each epoch can be partial.
        """
        block_keys = ["shard", "slot", "source", "epoch"]
        span = struct(*block_keys, "block_offset", "doc_offset", "length")
        spans_by_doc = self.pieces.groupBy("doc_id").agg(
            collect_list(span).alias("pieces")
        )
        span_texts = (
            docs.select("doc_id", "text")
            .join(spans_by_doc, "doc_id")
            .select(
                "doc_id",
                "pieces",
                extract_matches(text_or_empty(), NON_WHITESPACE_PATTERN).alias(
                    "tokens"
                ),
            )
            .select("doc_id", "tokens", inline_outer("pieces"))
            .withColumn(
                "text", expr("concat_ws(' ', slice(tokens, doc_offset + 1, length))")
            )
        )
        parts = sort_array(
            collect_set(struct("block_offset", "doc_id", "length", "text"))
        )
        return (
            span_texts.groupBy(*block_keys)
            .agg(parts.alias("parts"))
            .selectExpr(
                *block_keys,
                "element_at(parts, -1).block_offset + element_at(parts, -1).length AS n_tokens",
                "parts.doc_id AS doc_ids",
                r"concat_ws('\n', parts.text) AS text",
            )
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus token count, split by the `weight` of each `source`.

    Each source is capped at `max_epochs` times its size, and any shortfall is redistributed to
    the other sources by weight. Each source contributes its target, rounded to a whole token.

    Null is treated as a regular source. Sources without a positive weight contribute nothing. Null
    and blank texts have size 0, and long texts span several blocks. Duplicate documents count once.
    Hash ties are broken by document id. Input with no tokens produces no blocks.
    """
    token_count = regexp_count(text_or_empty(), lit(NON_WHITESPACE_PATTERN)).cast(
        "bigint"
    )
    doc_token_counts = drop_null_doc_ids(docs).select(
        "doc_id", "source", token_count.alias("size")
    )
    sizes = materialize_as_table(
        doc_token_counts.groupBy("doc_id")
        .agg(F.max(struct("size", "source")).alias("row"))
        .select("doc_id", "row.*")
        .withColumn("source_key", _source_key())
    )
    targets = materialize(_compute_token_targets(sizes, weights, share, max_epochs))
    quotas = targets.filter("round(target) > 0").selectExpr(
        "source_key",
        "source",
        "source_size",
        "bigint(round(target)) AS wanted",
        f"(source_size + {block_tokens - 1}) DIV {block_tokens} AS epoch_blocks",
        "wanted DIV source_size * epoch_blocks"
        f" + (wanted % source_size + {block_tokens - 1}) DIV {block_tokens} AS quota",
    )
    draws = _sample_sources(quotas, blocks_per_shard, seed)
    slots = _assign_blocks(draws, quotas, block_tokens, seed)
    spans = (
        slots.join(_pack_documents(sizes, block_tokens, seed), ["source_key", "block"])
        .filter("block_offset < room")
        .withColumn("length", expr("int(least(length, room - block_offset))"))
        .drop("source_key", "room")
    )
    return MixPlan(sizes, targets, spans)


def assign_cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights cycling from 1 to `period` to sources in code-point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("source_key", _source_key())
    ranked = with_window_columns(sources, [], ["source_key"], rank=running_row_number())
    return ranked.selectExpr("source", f"(rank - 1) % {period} + 1 AS weight")


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed permutation of `[0, size)`, without a lookup table.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(current: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - current, size)
        should_swap = xxhash64(key, round_num, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("bigint"), swap_or_not)


def _source_key() -> Column:
    """Return a non-null join key for `source` that preserves its sort order, nulls last."""
    return expr("coalesce(concat('0', source), '1')")


def _compute_token_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by weighted water-filling, subject to each source's cap."""
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").alias("w")
    )
    sources = materialize(
        sizes.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .selectExpr(
            "*",
            "double(greatest(w, 0)) AS weight",
            f"source_size * {max_epochs} AS cap",
        )
    )
    total_tokens, total_cap = sources.selectExpr(
        "sum(source_size)", "sum(IF(weight > 0, cap, 0))"
    ).first()
    # Each candidate assumes only this source and those with a higher cap-to-weight ratio stay
    # under their caps. A wrong assumption underestimates tokens per unit weight, so take the max.
    candidates = with_window_columns(
        sources.filter("weight > 0").withColumn("tightness", expr("-cap / weight")),
        [],
        ["tightness", "source_key"],
        free_caps=running_sum("cap"),
        free_weight=running_sum("weight"),
    )
    remaining_budget = col("free_caps") + (
        share * (total_tokens or 0) - (total_cap or 0)
    )
    tokens_per_weight = (
        candidates.agg(F.max(remaining_budget / col("free_weight"))).first()[0] or 0.0
    )
    target = least(col("weight") * tokens_per_weight, col("cap"))
    return sources.select("source_key", "source", "source_size", target.alias("target"))


def _pack_documents(sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Concatenate each source's documents in hash order and split them at block boundaries."""
    doc_hash = xxhash64("doc_id", lit(seed))
    hashed = sizes.filter("size > 0").select(
        "doc_id", "source_key", "size", doc_hash.alias("lot")
    )
    hashed = hashed.withColumn("stretch", shiftright("lot", 64 - _HASH_BUCKET_BITS))
    bucket_keys = ["source_key", "stretch"]
    source_window = Window.partitionBy("source_key").orderBy("stretch")
    bucket_offsets = (
        hashed.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys,
            (F.sum("size").over(source_window) - col("size")).alias("earlier"),
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("lot", "doc_id")
    return (
        hashed.join(bucket_offsets, bucket_keys)
        .withColumn("stop", col("earlier") + F.sum("size").over(bucket_window))
        .withColumn("start", expr("stop - size"))
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_tokens}, (stop - 1) DIV {block_tokens})) block",
        )
        .selectExpr(
            "source_key",
            "block",
            "doc_id",
            f"int(greatest(start - block * {block_tokens}, 0)) AS block_offset",
            f"int(greatest(block * {block_tokens} - start, 0)) AS doc_offset",
            f"least(size - doc_offset, {block_tokens} - block_offset) AS length",
        )
    )


def _sample_sources(quotas: DataFrame, blocks_per_shard: int, seed: int) -> DataFrame:
    """Return the sampled `slots` and their `count` for each shard and source."""
    cumulative_quotas = with_window_columns(
        quotas.select("source_key", "quota"),
        [],
        ["source_key"],
        stop=running_sum("quota"),
    )
    total_slots = cumulative_quotas.selectExpr("coalesce(sum(quota), 1)").first()[0]
    num_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    position = permute_index(col("ticket"), lit(total_slots), lit(seed))
    return (
        cumulative_quotas.selectExpr(
            "*", f"explode(sequence(stop - quota, stop - 1, {_DRAWS_PER_ROW})) start"
        )
        .repartition(num_partitions, "start")
        .withColumn("stop", least("stop", col("start") + _DRAWS_PER_ROW))
        .selectExpr("source_key", "explode(sequence(start, stop - 1)) AS ticket")
        .withColumn("place", position)
        .groupBy("source_key", expr(f"place DIV {blocks_per_shard} AS shard"))
        .agg(
            count("*").alias("count"),
            expr(f"sort_array(collect_list(int(place % {blocks_per_shard}))) AS slots"),
        )
    )


def _assign_blocks(
    draws: DataFrame, quotas: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Assign each slot its source's next `block` and remaining token budget (`room`)."""
    cumulative_draws = with_window_columns(
        draws, ["source_key"], ["shard"], through=running_sum("count")
    )
    slots = (
        join_lookup(cumulative_draws, quotas, ["source_key"])
        .selectExpr("* EXCEPT (slots)", "posexplode(slots) AS (rank, slot)")
        .selectExpr(
            "*",
            "through - count + rank AS draw",
            "int(draw DIV epoch_blocks) AS epoch",
            "draw % epoch_blocks AS turn",
            f"source_size DIV {block_tokens} AS full_blocks",
            f"xxhash64(source_key, epoch, {seed}) AS key",
            f"wanted - epoch * source_size - turn * {block_tokens} AS room",
        )
    )
    # Keep the partial block last so tokens consumed can be derived from the step within the epoch.
    step = col("turn")
    full_blocks = col("full_blocks")
    block = when(
        step < full_blocks, permute_index(step, full_blocks, col("key"))
    ).otherwise(step)
    return slots.select(
        "shard", "slot", "source", "epoch", "source_key", block.alias("block"), "room"
    )
