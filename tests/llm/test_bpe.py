"""Test BPE encoding and decoding against the ``tokenizers`` library, and lossless round trips."""

import hashlib
import json
import os
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from fleetloom.llm import bpe
from fleetloom.llm.queries import default_tokenizer, token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_words,
    generate_fuzz_texts,
    read_sample_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u2003\x1c'sé\u0301İΣ😀中1²!<|",
    "  ",
    "The",
    "'ll",
    "aaaa",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_fuzz_texts(TEXT_FRAGMENTS, 600, 25),
    "<|startoftext|>x<|ENDOFTEXT|>",
    "".join(generate_words(20_000, 1)),
    "a" * 50_001 + " " + "=" * 3_000,
]
SPELLINGS = strategies.text("012", min_size=1)


def _tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(bpe, "_MEMO_CHARACTERS", 20_000)
    reference = Tokenizer.from_file(_tokenizer_path(name))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    encoded = bpe.encode(
        make_documents(spark, TEXTS, token_ids="old"), _tokenizer_path(name)
    )
    rows = sorted(bpe.decode(encoded, _tokenizer_path(name)).collect())
    assert [row.token_ids for row in rows] == expected
    assert [row.n_tokens for row in rows] == list(map(len, expected))
    assert [row.decoded for row in rows] == reference.decode_batch(expected, False)


def test_packed_ids_round_trip_losslessly(spark):
    path = _tokenizer_path("byte_bpe_50k.json")
    decoded = bpe.decode(
        bpe.encode(make_documents(spark, TEXTS), path, packed=True), path
    )
    assert column(decoded, "decoded") == [text or "" for text in TEXTS]


def test_readable_decoding_handles_invalid_ids_and_empty_input(spark):
    rows = [(0, None), (1, []), (2, [3306, None, -1, 10**6, 1002, 49407])]
    ids = spark.createDataFrame(rows, "doc_id long, token_ids array<int>").coalesce(1)
    decoded = bpe.decode(ids, default_tokenizer(), readable=True)
    assert column(decoded, "decoded") == ["", "", "hello world <|endoftext|>"]
    assert bpe.encode(make_documents(spark, []), default_tokenizer()).isEmpty()


@settings(database=None, deadline=None)
@given(
    strategies.lists(
        strategies.tuples(SPELLINGS, strategies.integers(1, 60)), min_size=1
    )
)
def test_merges_match_sequential_rules_for_short_and_long_words(word_specs):
    rules = [(0, 0, 3), (1, 0, 4), (3, 3, 5), (4, 2, 6), (2, 3, 7), (5, 1, 8)]
    words = expected = [fragment * repeats for fragment, repeats in word_specs]
    for left, right, merged_id in rules:
        expected = [word.replace(f"{left}{right}", str(merged_id)) for word in expected]
    ids = np.array([*"".join(words)], int)
    lengths = np.array([len(word) for word in words])
    merged = bpe.MergeRules(rules).apply(ids, lengths)
    assert [
        "".join(map(str, np.frombuffer(word, "<i4"))) for word in merged
    ] == expected


def test_cache_eviction_and_small_batches_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_CHARACTERS", 5_000)
    monkeypatch.setattr(bpe, "_WORDS_AT_ONCE", 7)
    reference = Tokenizer.from_file(default_tokenizer())
    texts = generate_fuzz_texts(TEXT_FRAGMENTS, 300, 25)
    encode_texts = bpe._build_text_encoder(bpe._load(default_tokenizer()))
    for text in texts:
        ids = np.frombuffer(encode_texts([text])[0], "<i4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    spec = {"model": {"type": "WordPiece"}, "pre_tokenizer": None, "added_tokens": []}
    Path(path := tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents(spark, ["x"]), str(path))


def test_token_digests_match_reference_on_sample_data(spark, sample_dir):
    reference = Tokenizer.from_file(default_tokenizer())
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(token_digests(spark, sample_dir).collect()) == sorted(expected)
