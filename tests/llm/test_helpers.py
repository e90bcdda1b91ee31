"""Test the helpers shared by the corpus operators."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetloom.llm import batches, joins
from fleetloom.llm.quality import QualityClassifier, score_quality
from fleetloom.llm.spans import SPANS_SCHEMA, pattern_spans, replace_spans
from fleetloom.llm.url_filter import classify_urls
from fleetloom.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_fuzz_texts,
)
from tests.support import collect_sorted_rows


def test_words_respect_text_boundaries_and_equal_windows_have_equal_hashes():
    texts = ["ab CD", "ef", None, "", " ab\tcd ", "x" * 40, "x" * 39 + "y"]
    words = Words(pa.array(["skipped", *texts]).slice(1), b" \t")
    assert words.counts.tolist() == [2, 1, 0, 0, 2, 1, 1]
    assert words.spellings().to_pylist()[:5] == [b"ab", b"cd", b"ef", b"ab", b"cd"]
    bigram_hashes = words.window_hashes(2)
    unigram_hashes = words.window_hashes(1)
    assert bigram_hashes[0] == bigram_hashes[3] and len(set(bigram_hashes)) == 5
    assert len(set(unigram_hashes)) == 5


def test_add_arrow_columns_replaces_conflicting_columns_and_preserves_others(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    docs = make_documents(
        spark, EDGE_CASE_TEXTS, SIZE="old", **{"a.b": "kept", "_0": "also"}
    )
    as_strings = batches.as_strings
    result = batches.add_arrow_columns(
        docs,
        ["text"],
        "size long",
        lambda: lambda texts: [list(map(len, as_strings(texts)))],
    )
    assert result.columns == ["doc_id", "text", "a.b", "_0", "size"]
    expected = [
        (n, text, "kept", "also", len(text or ""))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(result) == expected


def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEYS", 10)
    df = spark.range(4000).withColumn("key", F.greatest(F.col("id") - 2000, F.lit(0)))
    lookup = df.filter("key != 7").groupBy("key").count()
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(conf):
        joined = joins.skew_aware_lookup_join(
            df, lookup, ["key"], weight="count", spread_by="id"
        )
        rows = joined.select(
            "key", "count", F.spark_partition_id().alias("task")
        ).collect()
    assert len(rows) == 4000
    assert all(count == {0: 2001, 7: None}.get(key, 1) for key, count, _ in rows)
    assert len({partition_id for key, _, partition_id in rows if key == 0}) == 8


@pytest.mark.parametrize("operator", ["urls", "quality"])
def test_duplicates_from_one_site_are_distributed_across_partitions(
    spark, settings, operator
):
    record = {"url": "http://a.example/", "html": "", "text": "the same"}
    df = spark.range(0, 1600, 1, 16).withColumns(
        {k: F.lit(v) for k, v in record.items()}
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(conf):
        df = df.drop("id").checkpoint()
        if operator == "urls":
            result = classify_urls(df, [])
        else:
            result = score_quality(
                df, QualityClassifier((), 0.0, 0.5), host="url", path="html"
            )
        partition_ids = [
            row.task
            for row in result.withColumn("task", F.spark_partition_id()).collect()
        ]
    assert (
        len(partition_ids) == 1600
        and max(map(partition_ids.count, set(partition_ids))) <= 600
    )


def test_pattern_spans_use_code_point_offsets(spark):
    texts = EDGE_CASE_TEXTS + generate_fuzz_texts(["a", "b", "😀", "é", "\n"], 50, 60)
    result = make_documents(spark, texts).withColumn(
        "spans", pattern_spans(F.col("text"), "k", "ab*")
    )
    expected = [
        [("k", *m.span()) for m in re.finditer("ab*", text or "")] for text in texts
    ]
    assert column(result, "spans") == expected


def test_overlapping_spans_are_replaced_with_one_marker(spark):
    spans = [("a", 1, 5), ("b", 2, 3), ("c", 4, 6), ("d", 6, 7)]
    rows = [("😀123456\ufeff8", spans), (None, []), ("plain", [])]
    df = spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
    replaced = df.select(replace_spans(F.col("text"), F.col("spans"), F.upper))
    assert [row[0] for row in replaced.collect()] == ["😀AD\ufeff8", None, "plain"]
