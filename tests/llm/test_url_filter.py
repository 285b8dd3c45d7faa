"""URL filter tests. All URLs are synthetic."""

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import (
    count_words,
    classify_urls,
    extract_page_text,
    segment,
)
from tests.llm.support import with_clashing_columns
from tests.support import make_df, collect_sorted_rows

WORD_COUNTS = {
    "experts": 40,
    "exchange": 50,
    "expert": 60,
    "sex": 30,
    "change": 90,
    "the": 900,
    "best": 70,
    "online": 80,
    "garden": 30,
    "roads": 20,
    "news": 90,
    "lucky": 10,
    "spin": 10,
    "city": 50,
}


def run_url_filter(spark, rows, rules=(), **options):
    pages = with_clashing_columns(make_df(spark, "page_id bigint, url string", rows))
    vocabulary = make_df(spark, "word string, count long", WORD_COUNTS.items())
    return classify_urls(pages, rules, vocabulary, **options)


def test_segments_names_into_most_likely_words(spark):
    expected = {
        "expertsexchange": ["experts", "exchange"],
        "thebestgarden": ["the", "best", "garden"],
        "qzvwnews": ["qzvw", "news"],
        "q": ["q"],
    }
    names = make_df(spark, "name string", [(name,) for name in expected])
    vocabulary = make_df(spark, "word string, count long", WORD_COUNTS.items())
    assert dict(collect_sorted_rows(segment(names, vocabulary))) == expected


def test_longest_matching_rule_takes_precedence(spark, as_if_huge):
    long_path = "/" + "x" * 20_000
    cases = {
        "x://WWW.Example.COM/en/A?x/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#x": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://net/es/1": ("net", "/es/1", "net/es/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "x://É.org/a://b\n": ("É.org", "/a://b\n", None, "allow"),
        f"://{long_path}": ("", long_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = list(enumerate(cases))
    verdicts = run_url_filter(
        spark, [*rows, rows[0], (None, "http://a.org")], queries.URL_RULES
    )
    assert [row[1:-1] for row in collect_sorted_rows(verdicts)] == list(cases.values())


def test_blocks_hosts_on_segmented_words_but_not_partial_matches(spark):
    hosts = ["bestonlinecasino", "cityroads", *(f"gardennews{n}" for n in range(30))]
    verdicts = run_url_filter(
        spark, [(n, f"http://{host}.org/") for n, host in enumerate(hosts)]
    )
    assert collect_sorted_rows(verdicts.filter("verdict = 'block'"), "host") == [
        ("bestonlinecasino.org",)
    ]


def test_classifier_generalizes_from_labels_to_unseen_hosts(spark):
    hosts = [
        "luckyspin",
        "bestspin",
        "luckyonline",
        "citynews",
        "bestgarden",
        "gardenonline",
    ]
    hosts += ["spinlucky", "citygarden"]
    rows = [(n, f"http://{host}.org/") for n, host in enumerate(hosts)]
    labels = make_df(
        spark, "page_id bigint, is_blocked boolean", [(n, n < 3) for n in range(6)]
    )
    verdicts = run_url_filter(spark, rows, labels=labels).filter("page_id >= 6")
    assert collect_sorted_rows(verdicts, "page_id", "verdict") == [
        (6, "block"),
        (7, "allow"),
    ]


def test_classifier_detects_spam_hosts_in_sample_corpus(spark, corpus):
    scores = collect_sorted_rows(
        queries.url_verdicts(spark, str(corpus)), "host", "block_score"
    )
    assert len(scores) == 250
    assert all(("-" in host) == (score > 0.5) for host, score in scores)


def test_host_segmentation_uses_page_body_vocabulary(spark, tmp_path):
    page = f"<title>cross news</title><p>{'roads ' * 20}</p>"
    hosts = ["crossroads", "casino", *(f"news{n}" for n in range(30))]
    rows = [(n, f"http://{host}.org/", page) for n, host in enumerate(hosts)]
    pages = make_df(spark, "page_id bigint, url string, html string", rows)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts = queries.url_verdicts(spark, str(tmp_path))
    assert collect_sorted_rows(verdicts.filter("verdict = 'block'"), "host") == [
        ("casino.org",)
    ]


def test_only_visible_words_are_counted(spark):
    page = (
        '<!DOCTYPE html><title>Free</title><STYLE>p{top:0}</STYLE><script>t="</p>";go()</script>'
        '<!-- a > b --><p title="c > d">caf&eacute;&nbsp;<b>f</b>ree<br>win < lose&amp;</p><a href'
    )
    counts = count_words(
        make_df(spark, "html string", [(page,), (None,)]), extract_page_text()
    )
    assert dict(collect_sorted_rows(counts)) == {
        "free": 2,
        "café": 1,
        "win": 1,
        "lose": 1,
    }


def test_empty_table_has_no_verdicts(spark):
    assert run_url_filter(spark, []).count() == 0
