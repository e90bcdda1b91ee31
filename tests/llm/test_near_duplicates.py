"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import math
import random
import re
from itertools import combinations

import pytest

from fleetloom.llm import joins
from fleetloom.llm.bottom_k import SimilarityConfig
from fleetloom.llm.near_duplicates import drop_near_duplicates, near_duplicates
from fleetloom.llm.queries import DUPLICATE_GROUPS_SQL, duplicate_groups
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    run_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows


def _shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def _brute_force_deduplicate(texts):
    shingle_sets, group_ids = list(map(_shingles, texts)), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and group_ids[i] != group_ids[j] and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingle_sets[i]), group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]


def _make_adversarial_corpus():
    """Build near-threshold duplicates, a transitive chain, and texts dominated by a shared passage."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, "SAME", "a b c d", "a  B c\nd", "a b c"]
    for length, num_copies in ((16, 10), (60, 25), (400, 70), (3000, 8)):
        original = generate_words(length, length)
        for _ in range(num_copies):
            words = list(original)
            for index in rng.sample(range(length), rng.randint(0, length // 25 + 1)):
                words[index] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    chain_words = generate_words(1500, 1)
    shared_passage = generate_words(304, 2)
    texts += [
        " ".join(chain_words[start : start + 214]) for start in range(0, 1200, 30)
    ]
    texts += [
        " ".join(shared_passage + generate_words(suffix_len, -suffix_len))
        for suffix_len in range(45, 160)
    ]
    texts += [" ".join(generate_words(404, 3)[:length]) for length in (404, 304, 228)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_documents", [500, 8])
def test_groups_match_brute_force(spark, monkeypatch, block_documents):
    if block_documents < 500:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "HOT_KEYS", 300)
    texts = _make_adversarial_corpus()
    docs = make_documents(spark, texts, id="own", component_id="own")
    assert collect_sorted_rows(
        near_duplicates(docs, block_documents=block_documents)
    ) == _brute_force_deduplicate(texts)


def test_sketch_false_negative_rate_at_threshold_is_below_one_in_a_million():
    config = SimilarityConfig()
    k = config.sketch_size
    min_overlaps = config.least_overlaps()
    assert min_overlaps[:8] == [1, 2, 3, 3, 4, 5, 6, 6]
    assert (
        sum(
            math.comb(k, n) * 0.75**n * 0.25 ** (k - n) for n in range(min_overlaps[-1])
        )
        < 1e-6
    )


def test_keeps_one_document_per_duplicate_group(spark):
    long_text = " ".join(generate_words(200_000, 4))
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (None, "a b"), (3, None), (4, None)]
    rows += [(5, long_text), (6, long_text + " more")]
    rows = [("own", *row) for row in rows]
    docs = spark.createDataFrame(rows, "kept string, doc_id long, text string")
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        rows[index] for index in (3, 0, 4, 5, 6)
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    actual = duplicate_groups(spark, sample_dir).collect()
    assert_same_rows(actual, run_sql(sample_dir, DUPLICATE_GROUPS_SQL))
