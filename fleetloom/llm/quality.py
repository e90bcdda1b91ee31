"""Score document quality with a hierarchical empirical Bayes model.

A logistic regression classifier, trained on labelled documents, scores each text. Its predicted
probabilities are summed per path and per host over the whole corpus. A host's rate of good
documents is shrunk towards the corpus rate, and a path's towards its host's, with prior strengths
estimated from the between-group variance. The path's rate then replaces the classifier's prior.

The texts are scanned twice, once for aggregation and once for scoring. They are shuffled only if
the per-path statistics are too large to broadcast.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.batches import as_bytes, add_arrow_columns, flatten_bytes
from fleetloom.llm.joins import skew_aware_lookup_join, unique_column_name
from fleetloom.llm.words import Words
from fleetloom.sources.scratch import materialise

# Character classes whose relative byte frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_CLASS_MEMBERSHIP = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)], float
)
# Smoothing terms added to byte and word counts, so very short texts don't produce extreme ratios.
_PADDING_BYTES, _PADDING_WORDS = 40, 8
# Keeps the logit finite for probabilities of 0 and 1.
_PROBABILITY_EPSILON = 1e-6
# Lower and upper bounds on prior strength, as document pseudo-counts.
_WEAKEST, _STRONGEST = 2.0, 1e6


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: character class and repetition ratios, word and text length."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    words = Words(texts, string.whitespace.encode())
    parts = np.split(data, offsets[1:-1])
    counts = [np.bincount(part, minlength=256) @ _CLASS_MEMBERSHIP for part in parts]
    ratios = [*(np.array(counts).T / (sizes + _PADDING_BYTES))]
    for width in (1, 3):
        distinct = np.array([len(shingles) for shingles in words.shingle_sets(width)])
        repeats = np.maximum(words.counts - width + 1 - distinct, 0)
        ratios.append(repeats / (words.counts + _PADDING_WORDS))
    word_length = (sizes + _PADDING_BYTES) / (words.counts + _PADDING_WORDS)
    return np.column_stack(
        [*ratios, *np.sqrt(ratios), np.log(word_length), np.log1p(sizes)]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic model over ``extract_text_features``, with its training set's positive rate."""

    weights: tuple[float, ...]
    intercept: float
    good_share: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds that each text is good, before applying host and path priors."""
        if not self.weights:
            return np.full(len(texts), self.intercept)
        return extract_text_features(texts) @ np.array(self.weights) + self.intercept


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_labelled: int = 20_000,
) -> QualityClassifier:
    """Fit a classifier on up to ``max_labelled`` documents in ``labels`` (key, quality 1 or 0).

    Documents are sampled by a hash of the key. Null labels and empty texts are excluded, and
    conflicting labels resolve to 0. Unless both classes are present, the result is an
    intercept-only model, which predicts a probability of 0.5 if there are no labels at all.
    """
    doc_labels = (
        labels.groupBy(key)
        .agg(F.min(F.col("quality").cast("int")).alias("good"))
        .dropna()
    )
    sample = doc_labels.join(docs.select(key).distinct(), key).orderBy(
        F.xxhash64(key), key
    )
    texts = docs.select(key, text).filter(F.col(text) != "")
    labelled = texts.join(F.broadcast(sample.limit(max_labelled)), key)
    features_df = add_arrow_columns(
        labelled,
        [text],
        "features array<double>",
        lambda: lambda batch: [list(extract_text_features(batch))],
    )
    table = features_df.drop(text).dropDuplicates([key]).toArrow().sort_by(key)
    targets = table["good"].to_numpy().astype(float)
    good_rate = float(targets.sum() + 1) / (len(targets) + 2)
    if len(set(targets)) < 2:
        return QualityClassifier(
            (), float(np.log(good_rate / (1 - good_rate))), good_rate
        )
    weights, intercept = _fit_logistic_regression(
        np.stack(table["features"].to_numpy()), targets
    )
    return QualityClassifier(tuple(weights.tolist()), intercept, good_rate)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit by Newton's method, with a standard normal prior on the standardised coefficients."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(targets))])
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probabilities) - coefficients
        )
        coefficients += step
        if np.abs(step).max() < 1e-8:
            break
    weights = coefficients[:-1] / scale
    return weights, float(coefficients[-1] - weights @ mean)


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    *,
    host: str | Column,
    path: str | Column,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``text_log_odds``, ``host_prior``, ``path_prior``, ``quality_score`` and ``accepted``.

    ``host`` and ``path`` identify a document's site and site section. ``quality_score`` is the
    posterior probability of good quality, and ``accepted`` is true if it is at least ``threshold``.
    The priors are leave-one-out estimates, so a document's own text is not counted twice.

    Null or blank texts score 0, are rejected and do not contribute to the priors. A null host or
    path forms its own group. Duplicate rows are each counted and get the same score. Empty input
    produces empty output.
    """

    def classify(texts: pa.Array) -> list[pa.Array]:
        is_non_blank = pc.match_substring_regex(as_bytes(texts), r"\S")
        return [pc.if_else(is_non_blank, classifier.log_odds(texts), None)]

    site_col, totals_col, size_col = (
        unique_column_name(docs, prefix) for prefix in ("_site", "_totals", "_size")
    )
    keyed_docs = docs.withColumn(site_col, F.array(F.xxhash64(host), F.xxhash64(path)))
    scored = add_arrow_columns(
        keyed_docs, [text], "text_log_odds double", lambda: classify
    )
    has_text = F.isnotnull("text_log_odds").cast("int")
    text_prob = _sigmoid(F.col("text_log_odds"))
    path_stats = materialise(
        scored.groupBy(F.col(site_col).alias("site"))
        .agg(
            F.sum(has_text).alias("n"),
            F.sum(text_prob).alias("good"),
            F.count("*").alias("size"),
        )
        .withColumn("host", F.col("site")[0])
    )
    path_stats, corpus_rate, host_strength, path_strength = _fit_priors(path_stats)

    totals_struct = F.struct("n", "good", "host_n", "host_good")
    site_lookup = path_stats.select("site", totals_struct, "size").toDF(
        site_col, totals_col, size_col
    )
    scored = skew_aware_lookup_join(scored, site_lookup, [site_col], weight=size_col)
    totals = F.col(totals_col)
    host_prior = _shrink_to_prior(
        totals.host_good - text_prob,
        totals.host_n - has_text,
        corpus_rate,
        host_strength,
    )
    path_prior = _shrink_to_prior(
        totals.good - text_prob, totals.n - has_text, host_prior, path_strength
    )
    log_likelihood_ratio = F.col("text_log_odds") - _logit(F.lit(classifier.good_share))
    score = _sigmoid(log_likelihood_ratio + _logit(path_prior))
    return scored.withColumns(
        {
            "host_prior": host_prior,
            "path_prior": path_prior,
            "quality_score": score,
            "accepted": (has_text > 0) & (score >= threshold),
        }
    ).drop(site_col, totals_col, size_col)


def filter_by_quality(
    docs: DataFrame, classifier: QualityClassifier, **options
) -> DataFrame:
    """Return the rows ``score_quality`` accepts with ``options``, preserving the input schema."""
    score_cols = (
        "text_log_odds",
        "host_prior",
        "path_prior",
        "quality_score",
        "accepted",
    )
    temp_names = {
        name: unique_column_name(docs, f"_{name}")
        for name in docs.columns
        if name.lower() in score_cols
    }
    scored = score_quality(docs.withColumnsRenamed(temp_names), classifier, **options)
    accepted_docs = scored.filter("accepted").drop(*score_cols)
    restored = accepted_docs.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
    return restored.select(*(f"`{name}`" for name in docs.columns))


def _fit_priors(path_stats: DataFrame) -> tuple[DataFrame, float, float, float]:
    """Return path statistics with host totals, the corpus rate, and both prior strengths."""
    sums = F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    host_stats = materialise(
        path_stats.groupBy("host").agg(*sums, F.count("*").alias("paths"))
    )
    n, good_count = host_stats.agg(F.sum("host_n"), F.sum("host_good")).first()
    corpus_rate = good_count / n if n else 0.5
    host_n = F.col("host_n")
    host_good = F.col("host_good")
    host_strength = _estimate_prior_strength(
        host_stats, host_good, host_n, F.lit(corpus_rate)
    )
    path_stats = materialise(
        skew_aware_lookup_join(
            path_stats, host_stats, ["host"], weight="paths", spread_by="site"
        )
    )
    host_rate = _shrink_to_prior(host_good, host_n, corpus_rate, host_strength)
    sibling_paths = path_stats.filter(F.col("paths") > 1)
    path_strength = _estimate_prior_strength(
        sibling_paths, F.col("good"), F.col("n"), host_rate
    )
    return path_stats, corpus_rate, host_strength, path_strength


def _estimate_prior_strength(
    groups: DataFrame, good_count: Column, n: Column, rate: Column
) -> float:
    """Estimate the strength of a beta prior with mean ``rate`` by the method of moments.

    The strength is a document pseudo-count. A group's good count has variance
    n p (1 - p) (1 + (n - 1) r), where p is ``rate`` and r = 1 / (strength + 1).
    """
    binomial_variance = n * rate * (1 - rate)
    excess_variance, scale = groups.agg(
        F.sum((good_count - n * rate) ** 2 - binomial_variance),
        F.sum(binomial_variance * (n - 1)),
    ).first()
    if not scale or excess_variance <= 0:
        return _STRONGEST
    return min(max(scale / excess_variance - 1, _WEAKEST), _STRONGEST)


def _shrink_to_prior(
    good_count: Column, n: Column, prior: Column | float, strength: float
) -> Column:
    return (good_count + strength * prior) / (n + strength)


def _sigmoid(log_odds: Column) -> Column:
    return F.coalesce((1 + F.tanh(log_odds / 2)) / 2, F.lit(0.0))


def _logit(probability: Column) -> Column:
    return F.log(
        (probability + _PROBABILITY_EPSILON) / (1 - probability + _PROBABILITY_EPSILON)
    )
