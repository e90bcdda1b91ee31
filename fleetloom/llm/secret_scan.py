"""Detect credentials in text with regex patterns and a randomness model.

Detection runs per row using only Spark's built-in functions and requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.randomness import RandomnessModel
from fleetloom.llm.spans import sort_spans, let, pattern_spans, replace_spans

PATTERN_KINDS = ("assign", "access", "hex")
REDACTION_MARKER = "<SECRET>"
MIN_SCORE = 0.5

# Known patterns: assignments to credential-like names, access key IDs and long hex strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARACTERS = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
# Candidates for model scoring: runs of key characters that are long enough to be a key.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
# Excludes separator lines and placeholders like XXXX-XXXX; a Markov chain can't detect repetition.
_MIN_DISTINCT_CHARACTERS = 8


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``secrets`` column of spans (kind, start, end), ordered by start and then kind.

    Each text is scanned in full. The kind is one of ``PATTERN_KINDS``, or ``random`` for any other
    run of 16 or more key characters that has enough distinct characters and scores at least
    ``min_score``. Spans of different kinds may overlap. Null or empty texts have no spans,
    duplicate rows get the same spans, and empty input produces empty output.
    """
    return docs.withColumn("secrets", _secret_spans(F.col(text), model, min_score))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace ``find_secrets`` matches with ``REDACTION_MARKER``, preserving all rows and nulls."""
    spans = _secret_spans(F.col(text), model, min_score)
    redacted = let(
        spans,
        lambda secrets: replace_spans(
            F.col(text), secrets, lambda _: F.lit(REDACTION_MARKER)
        ),
    )
    return docs.withColumn(text, redacted)


def _secret_spans(text: Column, model: RandomnessModel, min_score: float) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARACTERS
        )

    def is_random_token(token: Column) -> Column:
        has_distinct_chars = (
            F.size(F.array_distinct(F.split(token, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return (
            (model.score(token) >= min_score)
            & has_distinct_chars
            & ~token.rlike(f"^(?:{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN})$")
        )

    return sort_spans(
        pattern_spans(text, "assign", _ASSIGNMENT_PATTERN, has_min_value_length),
        pattern_spans(text, "access", _ACCESS_KEY_PATTERN),
        pattern_spans(text, "hex", _HEX_PATTERN),
        pattern_spans(text, "random", _CANDIDATE_PATTERN, is_random_token),
    )
