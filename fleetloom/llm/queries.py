"""Jobs that run each operator on a data directory's corpus tables with production settings.

The jobs return row-level results, with large values replaced by digests so that runs are cheap to
compare. Call the operators directly to get the full texts, spans and tokens.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm import bpe, randomness
from fleetloom.llm.decontamination import find_contamination, is_contaminated
from fleetloom.llm.html_text import extract_text
from fleetloom.llm.license_scan import find_licenses
from fleetloom.llm.near_duplicates import near_duplicates
from fleetloom.llm.neighbours import nearest_neighbours
from fleetloom.llm.personal_data import FORMAT_BASED_KINDS, find_personal_data
from fleetloom.llm.quality import fit_classifier, score_quality
from fleetloom.llm.secret_scan import PATTERN_KINDS, find_secrets
from fleetloom.llm.spans import format_spans
from fleetloom.llm.tables import read_corpus
from fleetloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Documents have no URL, so use the source as the host and the language as the path.
DOCUMENT_SITE = {"host": "source", "path": "lang"}
NEIGHBOURS, QUERY_EVERY = 20, 20

# Equivalent DuckDB SQL for two of the jobs.
_SQL_DIR = Path(__file__).parent / "sql"
DUPLICATE_GROUPS_SQL = (_SQL_DIR / "duplicate_groups.sql").read_text(encoding="utf-8")
BENCHMARK_OVERLAP_SQL = (_SQL_DIR / "benchmark_overlap.sql").read_text(encoding="utf-8")


def default_tokenizer() -> str:
    """Return the path of the production tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by its host's trust and distrust scores."""
    classified = classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document."""
    docs = _read_texts(spark, data_dir)
    findings = find_secrets(
        docs, randomness.train(randomness.generate_labelled_samples(docs))
    )
    return findings.select(
        "doc_id", *_span_report_columns(F.col("secrets"), PATTERN_KINDS)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and its overall licence category."""
    findings = find_licenses(_read_texts(spark, data_dir))
    list_cols = [
        F.array_join(name, ",").alias(name)
        for name in ("licenses", "license_sentences")
    ]
    return findings.select("doc_id", "license_category", *list_cols)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in each document."""
    findings = find_personal_data(_read_texts(spark, data_dir))
    return findings.select(
        "doc_id", *_span_report_columns(F.col("personal_data"), FORMAT_BASED_KINDS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and its host and path priors."""
    docs = read_corpus(spark, data_dir, "documents")
    classifier = fit_classifier(docs, read_corpus(spark, data_dir, "labels"))
    return score_quality(docs, classifier, **DOCUMENT_SITE).select(
        "doc_id",
        "quality_score",
        "accepted",
        "text_log_odds",
        "host_prior",
        "path_prior",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of both outputs."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    encoded = bpe.encode(
        _read_texts(spark, data_dir), tokenizer_file, packed=True
    ).drop("text")
    return bpe.decode(encoded, tokenizer_file).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one per group to keep."""
    return near_duplicates(_read_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "html")
    return extract_text(pages).drop("html")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    scanned = find_contamination(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    contamination = F.col("contamination")
    return scanned.select(
        "doc_id",
        contamination.n_words.alias("n_words"),
        contamination.n_hit.alias("n_hit"),
        F.size(contamination.item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(contamination.item_ids, ","), 256).alias("items_sha256"),
        is_contaminated(contamination).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ID is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS).sortWithinPartitions(
        "query_id", "rank"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return columns with a count per base kind, a digest of those spans, and the full span list."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_by_kind(*base_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), format_spans(spans).alias("spans")]
