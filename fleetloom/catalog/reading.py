"""Read views as DataFrames from their stored SQL definitions.

Only the requested views and their upstream dependencies are loaded, so the catalog can be any
size. Spark's parser extracts each query's object references, and Spark analyses and runs it.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple
from uuid import uuid4

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.sql_text import to_spark_dialect
from fleetloom.views.references import OBJECT_NAME_COLUMNS, is_view

# Fully qualified name: (project, dataset, object name).
Name = tuple[str, ...]
# Loads a table given its project, dataset and name.
TableOpener = Callable[[str, str, str], DataFrame]


class ViewUnavailable(LookupError):
    """Error describing why a view cannot be read."""


class _ObjectReference(NamedTuple):
    """An object reference and its position in the SQL text."""

    start: int
    end: int
    name: Name
    has_alias: bool


def open_views(
    objects: DataFrame, names: Collection[Name], open_table: TableOpener
) -> dict[Name, DataFrame | ViewUnavailable]:
    """Resolve each named view in the deployed ``objects`` to a lazy DataFrame or an error.

    A view is unavailable if its SQL is not a single valid query, references a missing object or
    column, or depends on itself or an unavailable view. Object names must match exactly.
    """
    spark = objects.sparkSession
    definitions, references, errors = _load(objects, names)
    sorter = TopologicalSorter(
        {name: [ref.name for ref in references.get(name, ())] for name in definitions}
    )
    # Views in or downstream of a cycle never become ready; the rest are unaffected.
    with suppress(CycleError):
        sorter.prepare()

    temp_views: dict[Name, str] = {}
    try:
        while ready := sorter.get_ready():
            for name in ready:
                if name in errors:
                    continue
                temp_view = f"view_{uuid4().hex}"
                try:
                    if name in references:
                        query = _substitute_temp_views(
                            definitions[name].text, references[name], temp_views
                        )
                        # The parser only accepts a query here, so view SQL cannot run commands.
                        spark.sql(f"CREATE TEMPORARY VIEW {temp_view} AS {query}")
                    else:
                        open_table(*name).createTempView(temp_view)
                except AnalysisException as error:
                    errors[name] = str(error).splitlines()[0]
                else:
                    temp_views[name] = temp_view
                    sorter.done(name)
        return {
            name: (
                spark.table(temp_views[name])
                if name in temp_views
                else ViewUnavailable(
                    f"{'.'.join(name)}: {errors.get(name, 'blocked by an input')}"
                )
            )
            for name in names
        }
    finally:
        for temp_view in reversed(temp_views.values()):
            spark.catalog.dropTempView(temp_view)


def read_view(objects: DataFrame, name: Name, open_table: TableOpener) -> DataFrame:
    """Read a single view against the current tables, or raise ``ViewUnavailable``."""
    view = open_views(objects, [name], open_table)[name]
    if isinstance(view, ViewUnavailable):
        raise view
    return view


def _load(
    objects: DataFrame, names: Collection[Name]
) -> tuple[dict[Name, Row], dict[Name, list[_ObjectReference]], dict[Name, str]]:
    """Load the named objects and their transitive dependencies, breadth-first.

    Return the object definitions, view references and errors, each keyed by object name.
    """
    definitions, references, errors, pending = {}, {}, {}, set(names)
    while pending:
        frontier = objects.filter(
            F.col("project").isin({name[0] for name in pending})
            & F.concat_ws("\0", *OBJECT_NAME_COLUMNS).isin(
                ["\0".join(name) for name in pending]
            )
        )
        text = to_spark_dialect(F.coalesce("view_query", F.lit(""))).alias("text")
        for row in frontier.select(
            *OBJECT_NAME_COLUMNS, is_view().alias("is_view"), text
        ).collect():
            definitions[name := row[:3]] = row
            try:
                if row.is_view:
                    references[name] = _parse_references(
                        objects.sparkSession, row.text, row.project
                    )
            except ParseException:
                errors[name] = "not a query"
        errors |= dict.fromkeys(pending - definitions.keys(), "no such object")
        dependencies = {
            ref.name for name in pending for ref in references.get(name, ())
        }
        pending = dependencies - definitions.keys() - errors.keys()
    return definitions, references, errors


def _parse_references(
    spark: SparkSession, text: str, project: str
) -> list[_ObjectReference]:
    """Return a query's object references in order of appearance, excluding its CTEs."""
    relations, cte_names = [], set()
    stack = [(spark._jsparkSession.sessionState().sqlParser().parseQuery(text), False)]
    while stack:
        plan, has_alias = stack.pop()
        node_type = plan.nodeName()
        if node_type == "UnresolvedRelation":
            start = plan.origin().startIndex().get()
            stop = plan.origin().stopIndex().get()
            # Backticks may enclose a whole qualified name, which the parser treats as one part.
            parts = plan.multipartIdentifier().mkString(".").split(".")
            name = (project, *parts) if len(parts) == 2 else tuple(parts)
            relations.append(_ObjectReference(start, stop + 1, name, has_alias))
        inner_children = list(_iter_scala_seq(plan.innerChildren()))
        if node_type == "UnresolvedWith":
            cte_names.update(cte.alias().lower() for cte in inner_children)
        children = [*_iter_scala_seq(plan.children()), *inner_children]
        stack += [(child, node_type == "SubqueryAlias") for child in children]
    return sorted(
        {ref for ref in relations if ".".join(ref.name).lower() not in cte_names}
    )


def _iter_scala_seq(sequence) -> Iterator:
    return map(sequence.apply, range(sequence.size()))


def _substitute_temp_views(
    text: str, references: list[_ObjectReference], temp_views: dict[Name, str]
) -> str:
    """Replace object references in the SQL with their temporary view names.

    This is needed because Spark identifiers are case-insensitive and have no project qualifier.
    """
    for ref in reversed(references):
        alias = "" if ref.has_alias else f" AS `{ref.name[-1].replace('`', '``')}`"
        text = f"{text[: ref.start]} {temp_views[ref.name]}{alias} {text[ref.end :]}"
    return text
