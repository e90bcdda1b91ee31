"""Tests for pipeline stages using injected documents. The spam and credential are synthetic."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetloom.llm.queries import default_tokenizer
from fleetloom.llm.tables import read_corpus
from fleetloom.sources.scratch import materialise
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_sample_rows

FIRST_NEW_ID = 10**9


def _make_novel_texts(sample_dir, count):
    """Return high-quality sample texts in reverse word order to avoid duplicating the sample."""
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"]
    }
    docs = [
        doc
        for doc in read_sample_rows(sample_dir, "documents")
        if doc["doc_id"] in high_quality_ids
    ]
    texts = [
        doc["text"] for doc in docs if doc["n_chars"] > 1500 and "=" not in doc["text"]
    ]
    return [" ".join(text.split(" ")[200::-1]) for text in texts[:count]]


def test_each_stage_handles_its_injected_document(spark, sample_dir):
    clean_text, contaminated_prefix, secret_prefix = _make_novel_texts(sample_dir, 3)
    benchmark_text = read_sample_rows(sample_dir, "benchmark")[0]["text"]
    texts = [
        clean_text,
        "WIN!! BIG$$$ " * 50,
        f"{clean_text} more",
        f"{contaminated_prefix} {benchmark_text}",
    ]
    texts.append(f"{secret_prefix} password=n0tr3al99")
    injected_df = make_documents(spark, texts, lang="en", source="src1").withColumns(
        {
            "doc_id": F.col("doc_id") + FIRST_NEW_ID,
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs = input_df = read_corpus(spark, sample_dir, "documents").unionByName(
        injected_df
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialise(stage(spark, docs, sample_dir))
        rows_by_stage[name] = {
            r.doc_id - FIRST_NEW_ID: r
            for r in docs.filter(F.col("doc_id") >= FIRST_NEW_ID).collect()
        }
    assert list(map(sorted, rows_by_stage.values())) == [
        [0, 2, 3, 4],
        [0, 3, 4],
        [0, 4],
        [0, 4],
        [0, 4],
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for index, text in ((0, clean_text), (4, f"{secret_prefix} <SECRET>")):
        row = rows_by_stage["tokens"][index]
        assert (row.text, row.n_chars, row.token_ids) == (
            text,
            len(text),
            tokenizer.encode(text).ids,
        )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_preserve_edge_case_rows_and_extra_columns(
    spark, sample_dir, stage
):
    extra_columns = dict.fromkeys(["kept", "contamination", "secrets", "id"], "own")
    docs = make_documents(
        spark, EDGE_CASE_TEXTS[:-1], lang=None, source=None, **extra_columns
    )
    docs = docs.withColumn("n_chars", F.nullif("doc_id", F.lit(3)))
    result_df = stage(spark, docs, sample_dir).select(*docs.columns)
    assert sorted(result_df.collect()) == sorted(docs.collect())


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["token_ids", "n_tokens"]
