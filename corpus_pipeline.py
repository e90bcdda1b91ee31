"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage consumes the previous stage's output, which is first materialised in the cluster's
shared storage. Every stage except the last preserves its input columns.

Empty input produces empty output at every stage, and texts are never truncated. Extra columns
pass through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm import bpe, randomness
from fleetloom.llm.decontamination import drop_contaminated
from fleetloom.llm.near_duplicates import drop_near_duplicates
from fleetloom.llm.quality import fit_classifier, filter_by_quality
from fleetloom.llm.queries import DOCUMENT_SITE, default_tokenizer
from fleetloom.llm.secret_scan import redact_secrets
from fleetloom.llm.tables import read_corpus
from fleetloom.sources.scratch import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality documents. Duplicate rows are all kept or all dropped."""
    classifier = fit_classifier(docs, read_corpus(spark, sf_dir, "labels"))
    return filter_by_quality(docs, classifier, **DOCUMENT_SITE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars``. No rows are dropped, and nulls are preserved."""
    model = randomness.train(randomness.generate_labelled_samples(docs))
    text_length = F.zeroifnull(F.length("text"))
    redacted = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), model
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    return bpe.encode(docs, default_tokenizer())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
