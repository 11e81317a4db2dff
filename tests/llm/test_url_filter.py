import random

import pytest
from pyspark.sql import functions as F

from larder.llm import queries
from larder.llm.url_features import extract_host, lexical_features, path_of
from larder.llm.url_filter import filter_urls, label_by_seed_words, train_url_model
from tests.llm.corpus import create_dataframe, has_passthrough_columns, generate_text
from tests.support import assert_rows_equal, physical_plan

LABELLED_SCHEMA = "url string, blocked boolean"


def made_up_url(n):
    """Generate a URL and its label. Blocked URLs have a random host, many parameters or a bad TLD."""
    rng, kind = random.Random(n), n % 6
    domain = f"{rng.getrandbits(64):x}" if kind == 0 else generate_text(n, 1)
    query = "&".join(
        f"p{i}={i}" for i in range(rng.randint(5, 8) if kind == 1 else n % 3)
    )
    tld = "invalid" if kind == 2 else "example"
    path = "/".join(generate_text(-n, rng.randint(1, 4)).split())
    return f"https://{domain}.{tld}/{path}?{query}", kind < 3


def test_tree_model_is_accurate_on_held_out_urls_and_uses_no_udfs(spark, as_if_large):
    training_rows = [
        *map(made_up_url, range(3000)),
        (None, True),
        ("http://a.example/", None),
    ]
    model = train_url_model(
        create_dataframe(spark, training_rows, LABELLED_SCHEMA),
        max_rows=1500,
        n_trees=5,
    )
    classified_df = filter_urls(
        create_dataframe(spark, map(made_up_url, range(3000, 4000)), LABELLED_SCHEMA),
        model,
    )
    rows = classified_df.collect()
    assert len(rows) == 1000 and has_passthrough_columns(rows)
    assert sum(row.blocked == (row.verdict == "block") for row in rows) >= 970
    assert not any(
        node in physical_plan(classified_df) for node in ("Python", "Arrow", "UDF")
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.ORG/x", "a.org", "/x", "org/", "allow"),
        ("http://org/", "org", "/", "org/", "allow"),
        (
            "http://Example.org/es/1?q#f",
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "x://m.example.org/en/19",
            "m.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://noexample.org/es/", "noexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://É.com/de/a://b\n", "É.com", "/de/a://b\n", "com/de/", "block"),
        ("http://a.org?x=/es/", "a.org", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://a.net/" + "x" * 99_999, "a.net", "/" + "x" * 99_999, None, "allow"),
        *((url, "", "", None, "allow") for url in (None, None, "", "a.com/de/", "://")),
    ]
    untrained_model = train_url_model(create_dataframe(spark, [], LABELLED_SCHEMA))
    pages_df = create_dataframe(
        spark, [(case[0], "old") for case in cases], "url string, host string"
    )
    classified_df = filter_urls(pages_df, untrained_model, queries.URL_RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert filter_urls(pages_df.limit(0), untrained_model).collect() == []


def test_single_class_training_data_produces_constant_model(spark):
    labelled_df = create_dataframe(
        spark, [("http://a.example/", True)], LABELLED_SCHEMA
    )
    assert (
        filter_urls(labelled_df, train_url_model(labelled_df)).first().verdict
        == "block"
    )


def test_lexical_features_match_expected_values_and_are_zero_for_null(spark):
    url = F.col("url")
    features = lexical_features(url, extract_host(url), path_of(url))
    urls_df = create_dataframe(
        spark, [(None,), ("ftp://a-b.a-b1/x//y.html?k=1&l=#m=2&n",)], "url string"
    )
    null_row, url_row = (
        urls_df.withColumns(features).orderBy("url").select(*features).collect()
    )
    assert set(null_row) == {0}
    assert (url_row.host_depth, url_row.path_depth, url_row.host_hyphens) == (2, 2, 2)
    assert (
        url_row.n_parameters,
        url_row.n_empty_parameters,
        url_row.extension_length,
    ) == (2, 1, 4)
    assert (url_row.host_digit_ratio, url_row.host_entropy) == pytest.approx(
        (1 / 8, 2.25)
    )


def test_url_verdicts_query_falls_back_to_model_when_no_rule_matches(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    labels_df = (
        label_by_seed_words(pages_df)
        .distinct()
        .join(pages_df.select("page_id", "url"), "url")
    )
    rows = queries.url_verdicts(spark, sample_dir).join(labels_df, "page_id").collect()
    unmatched_rows = [row for row in rows if row.rule is None]
    assert len(rows) == pages_df.count() and any(row.blocked for row in unmatched_rows)
    assert all(row.blocked == (row.verdict == "block") for row in unmatched_rows)
