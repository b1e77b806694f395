import random
from fnmatch import fnmatchcase

import pytest
from pyspark.errors import SparkRuntimeException

from panelytics.llm import queries, sql, url_filter
from tests.comparing import assert_rows_equal
from tests.llm import corpora

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "rule string, verdict string"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
EDGE_CASE_URLS = {
    "https://EXAMPLE.Org/es/1?x=/en/": (
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://a.b.example.org/en/19#f": (
        "a.b.example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/29": ("example.org", "/en/29", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://x.net/a.com/de/": ("x.net", "/a.com/de/", None, "allow"),
    "://com/de/\nb://org/": ("com", "/de/\nb://org/", "com/de/", "block"),
    "x?y=ftp://É\n.COM/fr/": ("É\n.com", "/fr/", "com/fr/", "allow"),
    "http://x.com/de/"
    + "a/" * 50_000: ("x.com", "/de/" + "a/" * 50_000, "com/de/", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_query_handles_edge_case_urls(spark, tmp_path):
    pages = spark.createDataFrame(enumerate(EDGE_CASE_URLS), PAGE_SCHEMA)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    result = queries.url_verdicts(spark, str(tmp_path))
    assert_rows_equal(
        result, [(i, *expected) for i, expected in enumerate(EDGE_CASE_URLS.values())]
    )
    path = f"{tmp_path}/pages.parquet/*.parquet"
    corpora.assert_matches_sql(result, sql.URL_VERDICTS, path, "pages")


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    corpora.assert_matches_sql(
        result, sql.URL_VERDICTS, f"{sample_dir}/pages.parquet", "pages"
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(parts):
        host = ".".join(rng.choices(parts, k=rng.randint(1, 3))).lower()
        return host, "".join(
            f"/{part}" for part in rng.choices(parts, k=rng.randint(0, 3))
        )

    words = ["a", "ab", "b", "a-b", "b+", "1", "12", "(é)", "$\\E"]
    urls = [generate_host_and_path(words) for _ in range(600)] * 2
    patterns = [generate_host_and_path([*words, "a*", "*b", "*"]) for _ in range(120)]
    rules = [(*pattern, rng.choice(url_filter.VERDICTS)) for pattern in patterns * 2]

    def classify_url(host, path):
        matching_rules = [
            (len(h + p), verdict, h + p)
            for h, p, verdict in rules
            if (fnmatchcase(host, h) or fnmatchcase(host, f"*.{h}"))
            and fnmatchcase(path, f"{p}*")
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return host, path, rule, verdict

    pages = spark.createDataFrame(
        [(None, f"http://{host}{path}") for host, path in urls], PAGE_SCHEMA
    )
    rule_rows = [(h + p, verdict) for h, p, verdict in rules] + [
        (None, "block"),
        ("", "block"),
    ]
    with corpora.disable_broadcast_joins(spark):
        classified_df = url_filter.classify_urls(
            pages, spark.createDataFrame(rule_rows, RULE_SCHEMA), default="block"
        )
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"),
        [classify_url(*url) for url in urls],
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    url_tokens = spark.createDataFrame(
        [(t,) for t in ["", "com", "com", "", "shop", ""]], "token string"
    )
    expected = {
        "Shop.com/": "shop",
        "com/news/tod": "news",
        "com/news": "com",
        "*ads*/": "",
    }
    rules = spark.createDataFrame([(rule, "block") for rule in expected], RULE_SCHEMA)
    assert_rows_equal(
        url_filter.index_rules(rules, url_tokens).select("rule", "token"),
        expected.items(),
    )


def test_filter_returns_allowed_rows_unchanged(spark):
    rows = [(1, "http://a.test/"), (2, "http://b.test/"), (3, None)]
    pages = corpora.with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    allowed_df = url_filter.filter_allowed_urls(
        pages, spark.createDataFrame([("b.test", "block")], RULE_SCHEMA)
    )
    assert allowed_df.columns == pages.columns
    assert_rows_equal(allowed_df.select("page_id"), [(1,), (3,)])
    corpora.assert_conflicting_columns_preserved(allowed_df)


def test_unknown_verdict_raises(spark):
    pages = spark.createDataFrame([(1, "http://a.test/")], PAGE_SCHEMA)
    with pytest.raises(SparkRuntimeException, match="allow or block for a.test/"):
        url_filter.classify_urls(
            pages, spark.createDataFrame([("a.test/", "deny")], RULE_SCHEMA)
        )


def test_empty_tables(spark):
    empty_rules = spark.createDataFrame([], RULE_SCHEMA)
    assert (
        url_filter.classify_urls(
            spark.createDataFrame([], PAGE_SCHEMA), empty_rules
        ).collect()
        == []
    )
    classified_df = url_filter.classify_urls(
        spark.createDataFrame([(1, "a://b/c")], PAGE_SCHEMA), empty_rules
    )
    assert_rows_equal(classified_df, [(1, "a://b/c", "b", "/c", None, "allow")])
