"""Test benchmark contamination detection against a brute-force n-gram search."""

import re

import numpy as np
import pytest

from fleetloom.llm import decontamination, words
from fleetloom.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from fleetloom.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from fleetloom.sources.scratch import materialise
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_words,
    generate_fuzz_texts,
    run_sql,
)
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"
TEXT_FRAGMENTS = ["a ", "B ", "é, ", "a-", "b\n", "7 "]


def _tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def _brute_force_overlap(text, items, window_words):
    doc_tokens = _tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(len(item := _tokenize(item)), window_words)
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1)} - {()}
        for start in range(len(doc_tokens)):
            if doc_tokens[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(doc_tokens),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("variant", ["one pass", "several passes", "colliding hashes"])
def test_contamination_matches_brute_force_search(spark, monkeypatch, variant):
    if variant == "colliding hashes":
        monkeypatch.setattr(words, "_scrambled", lambda values: values % np.uint64(3))
    item_texts = [
        text
        for text in generate_fuzz_texts(TEXT_FRAGMENTS, 30, 12, seed=1)
        if len(_tokenize(text)) > 2
    ]
    items = [
        *enumerate(item_texts),
        (90, None),
        (91, "..."),
        (None, "7 7"),
        (0, item_texts[0]),
    ]
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(TEXT_FRAGMENTS, 200, 40), "7", "7"]
    result = find_contamination(
        make_documents(spark, texts, contamination="old"),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        window_words=5,
        broadcast_bytes=200 if variant == "several passes" else 10**6,
    )
    expected = [_brute_force_overlap(text, items, 5) for text in texts]
    assert [row[:3] for row in column(result, "contamination")] == expected


@pytest.mark.parametrize("crowded", [False, True])
def test_chunked_benchmark_materialises_only_candidate_documents(
    spark, monkeypatch, crowded
):
    items = [" ".join(generate_words(40, seed)) for seed in range(30)]
    clean_texts = [" ".join(generate_words(60, seed)) for seed in range(100, 400)]
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *clean_texts,
            items[3],
            f"{clean_texts[0]} {' '.join(items)}",
        ],
    )
    benchmark = spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    materialised_counts = []

    def materialise_and_count(df):
        df = materialise(df)
        materialised_counts.append(df.count() if "doc_id" in df.columns else 0)
        return df

    monkeypatch.setattr(decontamination, "materialise", materialise_and_count)
    if crowded:
        monkeypatch.setattr(decontamination, "FILTER_BYTES", 1)
    multi_pass = find_contamination(docs, benchmark, broadcast_bytes=3_000)
    single_pass = find_contamination(docs, benchmark)
    assert column(multi_pass, "contamination") == column(single_pass, "contamination")
    assert max(materialised_counts) == (302 if crowded else 2)
    assert find_contamination(docs.limit(0), benchmark, broadcast_bytes=5_000).isEmpty()


def test_drops_documents_at_five_percent_overlap_or_removes_spans(spark):
    benchmark = spark.createDataFrame([(1, "Who is there?")], BENCHMARK_SCHEMA)
    texts = [
        None,
        "",
        "😀 who, IS there! " + "x " * 56,
        "who is there " + "x " * 58,
        "x " * 500_000,
    ]
    docs = make_documents(spark, texts, _found="own")
    retained_docs = drop_contaminated(docs, benchmark)
    assert retained_docs.columns == docs.columns and column(
        retained_docs, "doc_id"
    ) == [0, 1, 3, 4]
    expected_texts = [None, "", "😀 ! " + "x " * 56, " " + "x " * 58, texts[4]]
    assert column(remove_contaminated_spans(docs, benchmark), "text") == expected_texts
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    actual = benchmark_overlap(spark, sample_dir).collect()
    assert any(row.contaminated for row in actual)
    assert_same_rows(actual, run_sql(sample_dir, BENCHMARK_OVERLAP_SQL))
