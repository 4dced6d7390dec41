"""Test URL rules on handwritten examples and the model on held-out URLs. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.building import (
    assert_extra_columns_preserved,
    with_extra_columns,
    make_documents_df,
    get_query_plan,
    records,
)
from tickloom.llm import jobs, url_filter
from tickloom.llm.starters.urls import generate_labelled_urls
from tickloom.llm.url_filter import ALLOW, BLOCK, Rule


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.train_url_model(generate_labelled_urls(spark))


def collect_verdicts(spark, model, urls, rules=jobs.URL_RULES):
    return records(
        url_filter.classify_urls(
            make_documents_df(spark, list(urls)), model, rules, url="text"
        )
    )


def test_host_and_path_end_at_first_delimiter(spark, model):
    expected = {
        "HTTP://WWW.Exämple.ÖRG:80/A/b?c=/d#e": ("www.exämple.Örg:80", "/A/b"),
        "http://a.test?next=http://b.test/x": ("a.test", ""),
        "http://a.test#/x": ("a.test", ""),
        "a/b://c/d\ne": ("c", "/d\ne"),
        "file:///etc": ("", "/etc"),
        "a.test/x": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert [
        (row["host"], row["path"]) for row in collect_verdicts(spark, model, expected)
    ] == list(expected.values())


def test_longest_matching_rule_takes_precedence(spark, model):
    expected = {
        "https://casino.example.org/en/23": ("org/", ALLOW),
        "https://news.example.org/en/12": ("example.org/en/1", BLOCK),
        "https://EXAMPLE.org/es/": ("example.org/es/", BLOCK),
        "https://notexample.org/es/": ("org/", ALLOW),
        "https://example.org/ES/": ("org/", ALLOW),
        "https://com/de/x": ("com/de/", BLOCK),
        "https://news.example.org": (None, ALLOW),
        "https://casino-slots.example.net/fr/": (None, BLOCK),
    }
    assert [
        (row["rule"], row["verdict"])
        for row in collect_verdicts(spark, model, expected)
    ] == list(expected.values())


def test_block_rule_wins_ties_and_unknown_verdict_raises(spark, model):
    assert (
        collect_verdicts(
            spark, model, ["x://a.test"], [Rule(BLOCK, "a.test"), Rule(ALLOW, "a.test")]
        )[0]["verdict"]
        == BLOCK
    )
    with pytest.raises(ValueError, match="verdict"):
        collect_verdicts(spark, model, [], [Rule("maybe", "test")])


def test_model_is_accurate_on_held_out_urls(spark, model):
    held_out_df = url_filter.classify_urls(
        generate_labelled_urls(spark, 900, seed=7), model
    )
    assert (
        held_out_df.filter((F.col("verdict") == BLOCK) == F.col("blocked")).count()
        >= 0.97 * 900
    )


def test_training_labels_determine_blocked_urls(spark):
    urls = [
        f"http://{name}{i}.test/" for i in range(20) for name in ("kitten", "casino")
    ]
    labelled_df = make_df(
        spark, url=[*urls, None], blocked=[*("kitten" in url for url in urls), True]
    )
    rows = collect_verdicts(
        spark,
        url_filter.train_url_model(labelled_df),
        ["http://kittens.test/a", "http://casinos.test/a"],
        [],
    )
    assert [row["verdict"] for row in rows] == [BLOCK, ALLOW]
    with pytest.raises(ValueError, match="both"):
        url_filter.train_url_model(labelled_df.limit(0))


def test_classifies_edge_case_inputs_without_shuffle(spark, model, capsys):
    long_url = "http://" + "a." * 100_000 + "org/" + "b" * 1_000_000
    pages = with_extra_columns(
        make_documents_df(spark, [long_url, long_url, None], [1, 1, None]),
        "host",
        "rule",
        "score",
    )
    result_df = url_filter.classify_urls(pages, model, jobs.URL_RULES, url="text")
    first_row, duplicate_row, null_row = rows = records(result_df)
    assert (
        first_row == duplicate_row
        and first_row["rule"] == "org/"
        and null_row["verdict"] == ALLOW
    )
    assert_extra_columns_preserved(rows)
    assert "Exchange" not in get_query_plan(result_df, capsys)
    assert collect_verdicts(spark, model, []) == []
