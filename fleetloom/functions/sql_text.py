"""Regex-based extraction of table references from SQL, without a dialect-specific parser.

Matching follows the rule used for access grants, including its limitations: a name must be
dataset-qualified and followed by whitespace or the end of the text, and anything resembling one
after FROM or JOIN matches, even in ``extract(day from t.created_at )``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unicode_ignore_case(pattern: str) -> str:
    """Make the pattern case-insensitive, with Unicode whitespace, letter and digit classes."""
    return "(?iU)" + pattern.replace(r"\w", r"[\p{L}\p{N}_]")


# Block and line comments. The lazy ``.*?`` avoids a JVM stack overflow on long comments.
_LINE_COMMENT = r"--[^\n]*"
COMMENT_PATTERN = rf"(?s)/\*.*?\*/|{_LINE_COMMENT}"

# A table name: optional project, dataset and name, unquoted or in backticks or brackets.
_TABLE_NAME = r"[`\[]?(?:(\w[-\w]+?)`?[:.])?`?(\w+?)`?\.`?(\w+)[`\]]?"
REFERENCE_PATTERN = _unicode_ignore_case(rf"(?:FROM|JOIN)\s+{_TABLE_NAME}(?:\s|$)")

# Query execution needs a broader match: a mention can also follow a comma and precede anything.
MENTION_PATTERN = _unicode_ignore_case(rf"(?:\b(?:FROM|JOIN)\b|,)\s*+{_TABLE_NAME}")

# Comments (including '#') and string literals. An unterminated one captures the rest of the text
# as group 1, so that its terminator is searched for only once.
_ANY_COMMENT = rf"{COMMENT_PATTERN}|#[^\n]*"
_STRING_LITERAL = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+["]"""
_COMMENT_OR_STRING = rf"""{_ANY_COMMENT}|{_STRING_LITERAL}|((?:/\*|['"]).*)"""

# Expressions in which FROM is followed by a value rather than a table.
_NON_TABLE_FROM = r"(?i)\b(?:(?:EXTRACT|TRIM|SUBSTRING)\s*+\([^()]*?|IS(?:\s+NOT)?\s+DISTINCT\s+)\bFROM\b"
# A dangling keyword or trailing comma at the end of a clause.
_EMPTY_CLAUSE = (
    r"(?i)(?:(?<![\w.])(?:SELECT|FROM|WHERE|HAVING|JOIN|ON|BY|WITH)\b|,)\s*+"
    r"(?:[,);]|\z|(?:FROM|WHERE|HAVING|(?:GROUP|ORDER)\s+BY)\b)"
)


def strip_comments(sql: Column | str) -> Column:
    """Remove SQL comments, even those inside quotes.

    If one block comment is unterminated, so are all later ones. Only line comments are removed
    from that point on, since searching for each terminator would take quadratic time.
    """
    tail_pattern = rf"{COMMENT_PATTERN}|(/\*.*)"
    tail = F.array_join(F.regexp_extract_all(sql, F.lit(tail_pattern), 1), "")
    parts = F.regexp_replace(sql, tail_pattern, ""), F.regexp_replace(
        tail, _LINE_COMMENT, ""
    )
    may_be_unterminated = F.substring_index(sql, "*/", -1).contains("/*")
    stripped_sql = F.regexp_replace(sql, COMMENT_PATTERN, "")
    return F.when(may_be_unterminated, F.concat(*parts)).otherwise(stripped_sql)


def extract_references(sql: Column | str) -> Column:
    """Return an array with the text of every table reference outside comments, in order."""
    return F.regexp_extract_all(strip_comments(sql), F.lit(REFERENCE_PATTERN), 0)


def parse_reference(
    match: Column | str, default_project: Column | str, pattern: str = REFERENCE_PATTERN
) -> list[Column]:
    """Parse a match into ``ref_project``, ``ref_dataset`` and ``ref_name``, preserving case."""
    project, dataset, name = (
        F.regexp_extract(match, pattern, group) for group in (1, 2, 3)
    )
    return [
        F.coalesce(F.nullif(project, F.lit("")), default_project).alias("ref_project"),
        dataset.alias("ref_dataset"),
        name.alias("ref_name"),
    ]


def _replace_matches(
    text: Column | str, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Replace each match of ``pattern`` with ``rewrite(match)``."""
    replacements = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), rewrite)
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, repl: F.concat_ws("", prefix, repl),
    )
    return F.array_join(parts, "")


def _mask_comments_and_strings(sql: Column | str) -> Column:
    """Replace comments with a space and string literals with 0, leaving unterminated ones as is."""

    def mask_match(match: Column) -> Column:
        preserve = match.startswith("`") | (
            F.regexp_extract(match, _COMMENT_OR_STRING, 1) != ""
        )
        return F.when(preserve, match).when(match.rlike("^['\"]"), " 0 ").otherwise(" ")

    return _replace_matches(sql, rf"`[^`]*`|{_COMMENT_OR_STRING}", mask_match)


def _mask_non_table_from(sql: Column | str) -> Column:
    return F.regexp_replace(_mask_comments_and_strings(sql), _NON_TABLE_FROM, "(")


def extract_table_mentions(sql: Column | str) -> Column:
    """Return an array with every match of ``MENTION_PATTERN`` outside comments and strings."""
    return F.regexp_extract_all(_mask_non_table_from(sql), F.lit(MENTION_PATTERN), 0)


def references_undefined_table(sql: Column | str) -> Column:
    """Check whether FROM or JOIN references an unqualified name that is not defined as a CTE."""
    normalized_sql = F.lower(F.translate(_mask_non_table_from(sql), "`", ""))
    table_pattern = _unicode_ignore_case(
        r"\b(?:from|join)\s++(?!values\b|lateral\b)(\w++)(?![-.:]|\s*+\()"
    )
    cte_pattern = _unicode_ignore_case(
        r"(?:\bwith|\brecursive|,)\s*+(\w++)\s*+(?:\([^()]*+\)\s*+)?as\s*+\("
    )
    names = (
        F.regexp_extract_all(normalized_sql, F.lit(pattern), 1)
        for pattern in (table_pattern, cte_pattern)
    )
    return F.size(F.array_except(*names)) > 0


def to_spark_dialect(sql: Column | str) -> Column:
    """Convert '#' comments and ``[my-project:d.t]`` to Spark SQL and drop trailing semicolons."""
    table_pattern = rf"\b(?:FROM|JOIN)(?:\s|{_ANY_COMMENT})++(?!`){_TABLE_NAME}"
    terminator_pattern = rf";(?:[\s;]|{_ANY_COMMENT})*+\z"
    anchored_pattern = _unicode_ignore_case(rf"^{table_pattern}")

    def translate_match(match: Column) -> Column:
        parts = [
            F.nullif(F.regexp_extract(match, anchored_pattern, group), F.lit(""))
            for group in (1, 2, 3)
        ]
        quoted = F.format_string(
            "%s `%s`", F.left(match, F.lit(4)), F.concat_ws("`.`", *parts)
        )
        fallback = F.regexp_replace(match, "^#", "--")
        return F.when(match.rlike(anchored_pattern), quoted).when(
            ~match.startswith(";"), fallback
        )

    return _replace_matches(
        sql,
        _unicode_ignore_case(
            rf"`[^`]*`|{_COMMENT_OR_STRING}|{table_pattern}|{terminator_pattern}"
        ),
        translate_match,
    )


def is_blank(text: Column | str) -> Column:
    """Check whether the text contains only spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n")) == ""


def is_single_query(sql: Column | str) -> Column:
    """Check heuristically for a single query with no unclosed delimiters or empty clauses."""

    def is_well_formed(masked_sql: Column) -> Column:
        is_query = masked_sql.rlike(
            r"""(?i)\A[\s(]*+(?:SELECT|WITH)\b[^;'"`]*+[;\s]*+\z"""
        )
        is_complete = masked_sql.rlike(r"(?i)\bSELECT\b") & ~masked_sql.rlike(
            _EMPTY_CLAUSE
        )
        num_open, num_close = (
            F.regexp_count(masked_sql, F.lit(paren)) for paren in (r"\(", r"\)")
        )
        return (
            is_query
            & is_complete
            & (num_open == num_close)
            & ~masked_sql.contains("/*")
        )

    # Passing the masked SQL as a lambda argument evaluates it once for all the checks.
    return F.forall(
        F.array(F.regexp_replace(_mask_comments_and_strings(sql), "`[^`]*`", "x")),
        is_well_formed,
    )
