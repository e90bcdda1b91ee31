"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to known sentence IDs. The
sequence of IDs is then matched against ordered rules. Everything runs in Spark's built-in
functions, row by row, without a shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.license_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    RULES,
    SENTENCES,
    LicenseRule,
    build_alternation,
)
from fleetloom.llm.spans import let

UNKNOWN = "unknown"

# A full stop (except in "v. 2") or a blank line. Single newlines don't count: licences are hard-wrapped.
_SENTENCE_END = r"\.(?<!\b[vV]\.)\s|\n[ \t\r]*+\n"


def find_licenses(
    docs: DataFrame,
    *,
    text: str = "text",
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    legal_stems: str = LEGAL_STEMS,
) -> DataFrame:
    """Scan the full text of each document and add licence columns.

    ``license_sentences``  IDs of the legal sentences in order, ``unknown`` for unrecognised ones
    ``licenses``           the distinct licences matched by the rules, in order of appearance
    ``license_category``   the most restrictive of their categories; if no licence matches,
                           ``unknown`` when there are legal sentences, otherwise ``none``

    An unknown legal sentence breaks a rule's sequence, so a licence with an added clause is not
    mistaken for the original. Null or empty text yields empty arrays and the category ``none``.
    Duplicate rows get the same result, and empty input yields empty output.
    """
    sentence_ids = F.col("license_sentences")
    licenses = F.col("licenses")
    category_cases = [
        F.when(F.arrays_overlap(licenses, F.lit(names)), category)
        for category in CATEGORIES
        if (names := [rule.license for rule in rules if rule.category == category])
    ]
    fallback_category = F.when(F.size(sentence_ids) > 0, UNKNOWN).otherwise("none")
    return (
        docs.withColumn(
            "license_sentences",
            _extract_sentence_ids(F.col(text), sentences, legal_stems),
        )
        .withColumn("licenses", _match_license_rules(sentence_ids, rules))
        .withColumn("license_category", F.coalesce(*category_cases, fallback_category))
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.lower(F.regexp_replace(sentence, "[^A-Za-z0-9]+", " "))
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _extract_sentence_ids(
    text: Column, sentences: Mapping[str, str], legal_stems: str
) -> Column:
    """Extract sentence IDs in order. Notices often lack full stops, so a segment may yield several."""
    legal_pattern = f"(?i){legal_stems}"
    empty_array = F.array().cast("array<string>")
    known_pattern = rf"\b(?:{build_alternation(sentences.values())})\b"

    def lookup_sentence_id(matched_text: Column) -> Column:
        cases = [
            F.when(matched_text.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in sentences.items()
        ]
        return F.coalesce(*cases)

    def classify_sentence(sentence: Column) -> Column:
        matches = F.regexp_extract_all(
            _normalise_sentence(sentence), F.lit(known_pattern), 0
        )
        fallback_ids = F.when(
            sentence.rlike(legal_pattern), F.lit([UNKNOWN])
        ).otherwise(empty_array)
        return let(
            F.transform(matches, lookup_sentence_id),
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback_ids),
        )

    return F.coalesce(
        F.flatten(F.transform(F.split(text, _SENTENCE_END), classify_sentence)),
        empty_array,
    )


def _match_license_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matched licences. Each rule in turn rewrites its ``<id>`` tokens to ``[licence]``."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in rules:
        rule_pattern = "".join(
            f"(?:<{re.escape(name.removesuffix('?'))}>){'?' if name.endswith('?') else ''}"
            for name in rule.sentences.split()
        )
        sequence = F.regexp_replace(sequence, rule_pattern, f"[{rule.license}]")
    licenses = F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.*?)\]"), 1))
    fallback_licenses = F.lit([rule.license for rule in rules if rule.only_alone]).cast(
        "array<string>"
    )

    def apply_precedence(names: Column) -> Column:
        preferred = F.array_except(names, fallback_licenses)
        return F.when(F.size(preferred) > 0, preferred).otherwise(names)

    return F.when(F.size(sentence_ids) > 0, let(licenses, apply_precedence)).otherwise(
        sentence_ids
    )
