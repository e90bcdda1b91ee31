"""Tests for known secret formats against reference regexes, and the model on held-out strings.

All credentials are synthetic test data.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from fleetloom.llm import randomness
from fleetloom.llm.queries import secret_findings
from fleetloom.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from fleetloom.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_fuzz_texts,
    read_sample_rows,
)
from tests.support import final_plan

SECRET_PATTERNS = (
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
)


def _find_spans_by_regex(text):
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [
        (PATTERN_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs = read_corpus(spark, sample_dir, "documents")
    return randomness.train(randomness.generate_labelled_samples(docs))


def test_known_formats_match_reference_regexes(spark, model):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "😀",
        "\n",
    ]
    fragments += ["0123456789", "abcdef", "XYZ234567", "ab", "secret="]
    texts = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(fragments, 400, 40)
        + [f"é {'ab' * 12} " * 20_000]
    )
    detected_spans = column(
        find_secrets(make_documents(spark, texts, secrets="old"), model), "secrets"
    )
    pattern_spans = [
        [span for span in spans if span.kind != "random"] for spans in detected_spans
    ]
    assert pattern_spans == list(map(_find_spans_by_regex, texts))


def test_model_distinguishes_held_out_keys_from_non_secrets(spark, model):
    rng = random.Random(3)
    alphabets = [
        randomness.ALPHABET,
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(a, k=rng.randint(20, 40)))
        for a in alphabets
        for _ in range(100)
    ]
    non_secrets = """
        internationalization getElementsByClassName MAXIMUM_RETRY_ATTEMPTS AbstractSingletonBean
        usr/local/share/applications content-security-policy responsibilities electroencephalogram
        calculate_monthly_invoice_2024 NullPointerException 4111111111111111 ________________
    """.split()
    result_df = find_secrets(make_documents(spark, keys + non_secrets), model)
    flagged = list(map(bool, column(result_df, "secrets")))
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys)
    assert not any(flagged[len(keys) :])


def test_training_counts_transitions_and_ignores_nulls(spark):
    rows = [
        ("abab", True),
        ("aaaa", False),
        (None, True),
        ("", False),
        ("bbbb", None),
    ] * 20
    samples = spark.createDataFrame(rows, "token string, is_random boolean")
    trained = randomness.train(samples)
    untrained = randomness.train(samples.limit(0))
    score_columns = [
        m.score(F.lit(t)) for m in (trained, untrained) for t in ("ababab", "aaaaaa")
    ]
    alternating_score, constant_score, *untrained_scores = (
        spark.range(1).select(*score_columns).first()
    )
    assert alternating_score > 1 and constant_score < -1 and untrained_scores == [0, 0]


def test_redaction_preserves_other_text_and_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, f'é token = "{"4f" * 20}" and q7ZxP2mK9vLw4RtY8bNc3JhD.']
    redacted_df = redact_secrets(make_documents(spark, texts, secrets="own"), model)
    assert column(redacted_df, "text") == [
        *EDGE_CASE_TEXTS,
        'é <SECRET>" and <SECRET>.',
    ]
    assert set(column(redacted_df, "secrets")) == {"own"}


def test_training_handles_empty_corpus(spark):
    docs = make_documents(spark, [])
    assert find_secrets(
        docs, randomness.train(randomness.generate_labelled_samples(docs))
    ).isEmpty()


def test_job_matches_reference_regexes_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    result_df = secret_findings(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", final_plan(result_df))
    findings_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc in read_sample_rows(sample_dir, "documents"):
        row, spans = findings_by_id[doc["doc_id"]], _find_spans_by_regex(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(serialized_spans.count(kind) for kind in PATTERN_KINDS)
        assert bool(row.spans) == bool(spans)
