"""Distinguish random strings from ordinary identifiers with two character-level Markov chains.

One chain is trained on each class of labelled samples. A string's score is the per-character
log-likelihood ratio of the two. Counting and scoring use only Spark's built-in functions.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# State 0 is the start of a string, or a character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
# Weight of the uniform distribution mixed into both chains to limit the effect of unseen bigrams.
_SMOOTHING = 0.05

# Common words in source code identifiers, which a prose corpus may lack.
_CODE_WORDS = """
    abstract access account action adapter address application array async attribute auth backup
    balance base binary block buffer build button cache callback channel check child class click
    client column command component config connection content context controller convert copy count
    create current customer data database debug default delete document download dynamic element
    enable engine error event exception execute export factory fetch field file filter find first
    format function get global graph group handler header helper http image import index init input
    instance interface item java job json key layout length library list load local lock logger main
    manager map maximum message method minimum model module name network next node number object
    offset option order output package page parser path payment process project property provider
    proxy public query queue read remove render request resource response result retry row save
    schema search server service session set size source start state static status stream string
    style switch sync system table task test text thread time timeout type update user utils
    validate value vector version view widget window worker write zone
""".split()


def _state_index(character: Column) -> Column:
    return F.instr(F.lit(ALPHABET), character)


@dataclass(frozen=True)
class RandomnessModel:
    """Row-major table of log P(next | random) - log P(next | ordinary) for each transition."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character; positive suggests a random token."""
        # Use one string that the optimiser constant-folds to an array, not thousands of literals.
        ratios_csv = ",".join(f"{ratio:.2f}" for ratio in self.log_ratios)
        table = F.split(F.lit(ratios_csv), ",").cast("array<double>")

        def make_accumulator(state: Column, total: Column) -> Column:
            return F.struct(state.alias("state"), total.alias("total"))

        result = F.aggregate(
            F.transform(F.split(token, ""), _state_index),
            make_accumulator(F.lit(0), F.lit(0.0)),
            lambda acc, state: make_accumulator(
                state, acc.total + F.get(table, acc.state * _NUM_STATES + state)
            ),
        )
        return F.try_divide(result.total, F.length(token))


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both chains to ``samples`` (token, is_random), ignoring rows with nulls.

    Only the transition counts per class are collected to the driver. A state not observed in a
    class gets uniform transition probabilities, so without samples every string scores 0.
    """
    states = F.transform(F.split("token", ""), _state_index)
    pairs = F.zip_with(
        F.array_prepend(states, 0), states, lambda prev, curr: prev * _NUM_STATES + curr
    )
    transitions = samples.filter(F.col("token") != "").select(
        F.col("is_random").cast("boolean"), F.explode(pairs).alias("pair")
    )
    counts = {label: [0] * _NUM_STATES**2 for label in (True, False)}
    for label, pair, count in (
        transitions.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[label][pair] = count
    random_probs = _fit_markov_chain(counts[True])
    ordinary_probs = _fit_markov_chain(counts[False])
    return RandomnessModel(
        tuple(math.log(a / b) for a, b in zip(random_probs, ordinary_probs))
    )


def _fit_markov_chain(counts: list[int]) -> list[float]:
    probabilities = []
    for row_start in range(0, len(counts), _NUM_STATES):
        row = counts[row_start : row_start + _NUM_STATES]
        pseudo_count = 1 + _SMOOTHING * sum(row)
        total = sum(row) + pseudo_count
        probabilities += [(count + pseudo_count / _NUM_STATES) / total for count in row]
    return probabilities


def generate_labelled_samples(
    docs: DataFrame,
    *,
    text: str = "text",
    num_docs: int = 1_000,
    max_phrases: int = 10_000,
) -> DataFrame:
    """Generate synthetic training samples (token, is_random) from an unlabelled corpus.

    Up to ``max_phrases`` short phrases are extracted from about ``num_docs`` texts, sampled by hash
    from the whole corpus, and another ``max_phrases`` are built from source code words. Each phrase
    yields an identifier in a common naming style and a digest in a common key alphabet.
    """
    sampled_docs = docs.filter(
        F.pmod(F.xxhash64(text), F.lit(max(docs.count(), 1))) < num_docs
    )
    up_to_three_words = (
        r"(?<![A-Za-z0-9])[A-Za-z]{1,40}(?: [A-Za-z]{1,40}){0,2}(?![A-Za-z0-9])"
    )
    matches = F.regexp_extract_all(text, F.lit(up_to_three_words), 0)
    prose_phrases = (
        sampled_docs.select(text)
        .distinct()
        .select(F.explode(matches).alias("phrase"))
        .distinct()
    )
    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    words = [
        _pick_option(vocabulary, F.xxhash64("id", F.lit(position)))
        for position in range(3)
    ]
    code_phrases = docs.sparkSession.range(max_phrases).select(F.concat_ws(" ", *words))
    phrases = (
        prose_phrases.orderBy(F.xxhash64("phrase"))
        .limit(max_phrases)
        .union(code_phrases)
    )
    phrase = F.lower("phrase")
    samples = F.stack(
        F.lit(2), _phrase_to_identifier(phrase), F.lit(False), _key(phrase), F.lit(True)
    )
    return phrases.select(samples.alias("token", "is_random"))


def _pick_option(options: Column, hash_value: Column) -> Column:
    return F.get(options, F.pmod(hash_value, F.size(options)).cast("int"))


def _phrase_to_identifier(phrase: Column) -> Column:
    pascal = F.translate(F.initcap(phrase), " ", "")
    camel = F.concat(F.left(phrase, F.lit(1)), F.substr(pascal, F.lit(2)))
    lower = [F.translate(phrase, " ", separator) for separator in ("", "_", "-", "/")]
    upper = [F.translate(F.upper(phrase), " ", separator) for separator in ("", "_")]
    name = _pick_option(
        F.array(pascal, camel, *lower, *upper), F.xxhash64(phrase, F.lit("style"))
    )
    number = F.pmod(F.xxhash64(phrase, F.lit("number")), F.lit(100_000))
    separator = _pick_option(F.lit(["", "_", "-", "/"]), number)
    return F.when(
        number < 10_000, F.concat(name, separator, number.cast("string"))
    ).otherwise(name)


def _key(phrase: Column) -> Column:
    digest = F.sha2(phrase, 384)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    single_case = [
        case_fn(encoded)
        for encoded in (digest, base62)
        for case_fn in (F.lower, F.upper)
    ]
    encodings = F.array(base64, url_safe, base62, *single_case)
    return F.left(
        _pick_option(encodings, F.xxhash64(phrase, F.lit("alphabet"))), F.lit(32)
    )
