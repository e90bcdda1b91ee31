"""Tests for the quality classifier's held-out accuracy and site-level score adjustments."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetloom.llm.quality import (
    QualityClassifier,
    fit_classifier,
    filter_by_quality,
    score_quality,
)
from fleetloom.llm.queries import DOCUMENT_SITE, quality_scores
from fleetloom.llm.tables import read_corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, column, make_documents, read_sample_rows


class _LogOddsStub(QualityClassifier):
    """Classifier stub that parses each text as its log-odds value."""

    def log_odds(self, texts):
        return np.array(texts.to_pylist(), float)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    docs, labels = (
        read_corpus(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = score_quality(
        docs, fit_classifier(docs, labels.filter(~is_held_out)), **DOCUMENT_SITE
    )
    grouped_by_label = scored_df.join(labels.filter(is_held_out), "doc_id").groupBy(
        "quality"
    )
    acceptance_rates = dict(
        grouped_by_label.agg(F.avg(F.col("accepted").cast("int"))).collect()
    )
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.1


def test_site_priors_resolve_borderline_texts_and_shrink_for_sparse_sites(spark):
    texts_by_site = {
        ("clean", "a"): ["6"] * 60,
        ("spam", "a"): ["-6"] * 60,
        ("tiny", "a"): ["-6"],
        ("new", None): [],
        ("mixed", "articles"): ["6"] * 30,
        ("mixed", "tags"): ["-6"] * 30,
    }
    rows = [
        (*site, text) for site, texts in texts_by_site.items() for text in [*texts, "0"]
    ]
    rows.append(("spam", "a", "12"))
    docs = spark.createDataFrame(rows, "host string, path string, text string")
    scored_rows = score_quality(
        docs, _LogOddsStub((), 0.0, 0.5), host="host", path="path"
    ).collect()
    borderline_scores = {
        (row.host, row.path): row.quality_score
        for row in scored_rows
        if row.text == "0"
    }
    clean, spam, tiny, new, articles, tags = (
        borderline_scores[site] for site in texts_by_site
    )
    assert spam < 0.05 < tiny < new < 0.95 < clean
    assert new == pytest.approx(0.5, abs=0.02)
    assert tags < 0.1 and articles > 0.9
    assert all(row.accepted for row in scored_rows if row.text == "12")


def test_edge_case_rows_have_defined_scores(spark, sample_dir):
    sample_docs, labels = (
        read_corpus(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_classifier(
        sample_docs.union(sample_docs), labels.union(labels), max_labelled=300
    )
    high_quality_text = (
        sample_docs.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 999")
        .first()
        .text
    )
    # The spam text is synthetic test data.
    texts = [
        *EDGE_CASE_TEXTS[:3],
        high_quality_text,
        high_quality_text,
        "BUY!! " * 200_000,
    ]
    docs = make_documents(
        spark, texts, source=None, lang="en", accepted="own", _site="own"
    )
    scores = column(score_quality(docs, classifier, **DOCUMENT_SITE), "quality_score")
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] > 0.9 and scores[5] < 0.1
    filtered_df = filter_by_quality(docs, classifier, **DOCUMENT_SITE)
    assert sorted(filtered_df.collect()) == sorted(
        docs.filter("doc_id IN (3, 4)").collect()
    )


def test_handles_missing_labels_and_empty_input(spark):
    docs = make_documents(spark, ["one", "two", None], source="s", lang=None)
    labels = spark.createDataFrame(
        [(0, None), (None, 0), (9, 0)], "doc_id long, quality int"
    )
    for input_df, expected in ((docs, ["one", "two"]), (docs.limit(0), [])):
        filtered_df = filter_by_quality(
            input_df, fit_classifier(input_df, labels), **DOCUMENT_SITE
        )
        assert column(filtered_df, "text") == expected


def test_job_scores_every_document(spark, sample_dir):
    scores = column(quality_scores(spark, sample_dir), "quality_score")
    assert len(scores) == len(read_sample_rows(sample_dir, "documents"))
    assert 0 <= min(scores) < 0.1 and 0.9 < max(scores) <= 1
