"""Tests for URL filter rules and link-graph score propagation. All hosts are synthetic."""

import random

import numpy as np
import pytest

from fleetloom.llm.queries import URL_RULES, url_verdicts
from fleetloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    count_host_links,
    classify_urls,
    propagate,
)
from tests.llm.corpus import column, read_sample_rows
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def _make_page(page_id, host, *targets):
    return (
        page_id,
        f"http://{host}/",
        "".join(f'<a href="https://{target}/x">x</a>' for target in targets),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/en/12?x=/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/21#/en/1": ("example.org", "/en/21", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://b.com/de/": ("b.com", "/de/", "com/de/", BLOCK),
        "http://É.com/DE/": ("É.com", "/DE/", None, ALLOW),
        "http://c.org?next=http://b.com/de/": ("c.org", "", None, ALLOW),
        "http://d.org:80/": ("d.org:80", "/", None, ALLOW),
        "b.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None, "old", "old") for page_id, url in enumerate(cases)]
    pages = spark.createDataFrame(
        rows + rows[:1], f"{PAGE_SCHEMA}, host string, trust string"
    )
    classified_df = classify_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert collect_sorted_rows(classified_df) == expected[:1] + expected


def test_counts_only_valid_cross_host_links(spark):
    html = (
        "<A class=x HREF = '//B.test/1'><a href=http://b.test><a href='/own'><a href=//a.test>"
        "<!-- <a href=//c.test> --><script>'<a href=//d.test>'</script><a data-href=//e.test>"
    )
    rows = [
        ("a.test", html + "<a " * 200_000),
        ("a.test", html),
        ("", html),
        ("f.test", ""),
    ]
    links = count_host_links(spark.createDataFrame(rows, "host string, html string"))
    assert collect_sorted_rows(links) == [("a.test", "b.test", 2)]


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    rows = [
        _make_page(0, "bad.test", "victim.test"),
        _make_page(1, "farm.test", "bad.test"),
        _make_page(2, "feeder.test", "farm.test"),
        _make_page(3, "victim.test"),
        _make_page(4, "good.test", "news.test"),
        _make_page(5, "news.test", "bad.test"),
        _make_page(6, "alone.test"),
    ]
    seeds = spark.createDataFrame(
        [("GOOD.test", ALLOW), (None, BLOCK)], ["host", "verdict"]
    )
    classified_df = classify_urls(
        spark.createDataFrame(rows, PAGE_SCHEMA), [Rule(BLOCK, "bad.test", "/")], seeds
    )
    assert column(classified_df, "verdict", "page_id") == [BLOCK] * 3 + [ALLOW] * 4


@pytest.mark.parametrize("targets", [(), ("hub.test",)], ids=["unlinked", "linked"])
def test_unrelated_seeds_do_not_affect_verdicts(spark, targets):
    chain_pages = [
        _make_page(0, "h0.test"),
        *(_make_page(n, f"h{n}.test", f"h{n - 1}.test") for n in range(1, 5)),
    ]
    unrelated_pages = [_make_page(n, f"h{n}.org", *targets) for n in range(5, 2005)]
    rules = [Rule(BLOCK, "h0.test", "/"), Rule(ALLOW, "org", "/")]
    classified_df = classify_urls(
        spark.createDataFrame(chain_pages + unrelated_pages, PAGE_SCHEMA), rules
    ).filter("page_id < 5")
    assert column(classified_df, "verdict", "page_id") == [BLOCK] * 5
    assert column(classified_df, "distrust", "page_id") == pytest.approx(
        [0.85**n for n in range(5)]
    )


def test_scores_match_exact_pagerank_solution(spark):
    rng = random.Random(1)
    num_hosts = 12
    damping = 0.3
    weights = np.zeros((num_hosts, num_hosts), int)
    for _ in range(40):
        weights[tuple(rng.sample(range(num_hosts), 2))] += 1
    edges = [
        (f"h{src}", f"h{dst}", int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    links = spark.createDataFrame(edges, "src string, dst string, pages long")
    seeds = spark.createDataFrame(
        [("h0", ALLOW), ("h1", BLOCK)] * 2, "host string, verdict string"
    )
    scores = {row.host: row for row in propagate(links, seeds, damping).collect()}
    for name, matrix, seed in (("trust", weights, 0), ("distrust", weights.T, 1)):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, np.eye(num_hosts)[seed]
        )
        assert [scores[f"h{n}"][name] for n in range(num_hosts)] == pytest.approx(
            expected, abs=1e-3
        )


def test_empty_pages_and_rules_return_empty_result(spark):
    assert classify_urls(spark.createDataFrame([], PAGE_SCHEMA), []).isEmpty()


def test_job_classifies_every_page(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir).collect()
    assert len(verdicts) == len(read_sample_rows(sample_dir, "pages"))
    assert {row.verdict for row in verdicts} == {ALLOW, BLOCK}
