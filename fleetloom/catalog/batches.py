"""Read all of a project's views in batches.

Spark sorts the views topologically into waves. Views that a later batch depends on are
materialised, so each batch loads only its own SQL and direct inputs, regardless of lineage depth.

Waves are derived from regex matching, so they only determine the order. ``open_views`` decides
whether a view is readable, and resolves any unprocessed input (e.g. one in a cycle) from its SQL.
"""

import sys
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from hashlib import sha256

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.catalog.reading import Name, TableOpener, open_views
from fleetloom.catalog.serving import resolve_view_inputs
from fleetloom.plans.rollout import with_waves
from fleetloom.sources.scratch import materialise, new_scratch_path, tidy
from fleetloom.views.folder import VIEW_KEY
from fleetloom.views.lineage import node
from fleetloom.views.references import OBJECT_NAME_COLUMNS, VIEW, deployed_views

# Views keyed by (dataset, view name). Unreadable views map to None.
Views = dict[Name, DataFrame | None]

_PROCESSED_VIEWS_SCHEMA = (
    "project string, dataset string, object_name string, readable boolean"
)


def iter_view_batches(
    catalogs: Sequence[DataFrame],
    project: str,
    open_table: TableOpener,
    batch_size: int,
) -> Iterator[list[Views]]:
    """Yield one or more batches of up to ``batch_size`` views, with one mapping per catalog.

    Each catalog is a DataFrame of deployed objects. If their dependency orders conflict, the last
    catalog takes precedence.
    """
    readers = [_CatalogBatchReader(objects, open_table) for objects in catalogs]
    views = [
        deployed_views(objects).filter(F.col("project") == project)
        for objects in catalogs
    ]
    initial_names = [
        list(map(tuple, df.select(*VIEW).take(batch_size + 1))) for df in views
    ]
    if len(set().union(*initial_names)) <= batch_size:
        yield [reader.open(names) for reader, names in zip(readers, initial_names)]
        return

    pending = schedule = _build_read_schedule(views)
    while batch := pending.orderBy("place").take(batch_size):
        batch_end = batch[-1].place
        needed_later = {
            tuple(row.name)
            for row in batch
            if row.last_reader and row.last_reader > batch_end
        }
        yield [
            reader.open(
                [tuple(row.name) for row in batch if index in row.catalogs],
                needed_later,
            )
            for index, reader in enumerate(readers)
        ]
        cursor = F.struct(*map(F.lit, batch_end)).cast(
            schedule.schema["place"].dataType
        )
        pending = schedule.filter(F.col("place") > cursor)


@tidy
def _build_read_schedule(views: Sequence[DataFrame]) -> DataFrame:
    """Build the read order, with one row per view ``name``.

    ``catalogs`` lists the catalogs containing the view, ``place`` is its sort key, and
    ``last_reader`` is the sort key of its last direct dependent.
    """
    waves, edges = [], []
    for index, catalog_views in enumerate(views):
        names = catalog_views.select(*VIEW)
        inputs = resolve_view_inputs(catalog_views, names.toDF(*OBJECT_NAME_COLUMNS))
        dependencies = inputs.select("src", F.explode("inputs").alias("dst"))
        edges.append(materialise(dependencies.filter(F.col("src") != F.col("dst"))))
        waves.append(with_waves(names, edges[-1]).withColumn("catalog", F.lit(index)))
    latest_wave = F.max_by("wave", F.when(F.isnotnull("wave"), F.col("catalog")))
    wave = F.coalesce(latest_wave, F.lit(sys.maxsize)).alias("wave")
    schedule = materialise(
        reduce(DataFrame.union, waves)
        .groupBy(*VIEW)
        .agg(wave, F.collect_set("catalog").alias("catalogs"))
        .select(
            node(VIEW).alias("name"),
            "catalogs",
            F.struct("wave", *VIEW_KEY).alias("place"),
        )
    )
    last_readers = (
        reduce(DataFrame.union, edges)
        .join(schedule, F.col("src") == F.col("name"))
        .groupBy(F.col("dst").alias("name"))
        .agg(F.max("place").alias("last_reader"))
    )
    return schedule.join(last_readers, "name", "left")


class _CatalogBatchReader:
    """Batch reader for a single catalog's views.

    Later batches treat materialised views as tables and unreadable views as missing.
    """

    def __init__(self, objects: DataFrame, open_table: TableOpener):
        self._spark = objects.sparkSession
        self._objects = self._current = objects
        self._open_table = open_table
        self._folder = new_scratch_path(self._spark, "view-inputs")

    def open(
        self, names: Collection[Name], needed_later: Collection[Name] = ()
    ) -> Views:
        results = open_views(self._current, names, self._open_input)
        views = {
            n: view if isinstance(view, DataFrame) else None
            for n, view in results.items()
        }
        processed = [
            (*name, view is not None)
            for name, view in views.items()
            if name in needed_later and (view is None or self._save(name, view))
        ]
        if processed:
            self._record(processed)
        return {name[1:]: view for name, view in views.items()}

    def _save(self, name: Name, view: DataFrame) -> bool:
        try:
            view.write.parquet(self._path(name))
        except PySparkException:
            # Not fatal: downstream views may not need the column that failed to compute or write.
            return False
        return True

    def _record(self, processed: list[tuple]) -> None:
        path = f"{self._folder}/settled"
        readable = F.col("readable")
        self._spark.createDataFrame(processed, _PROCESSED_VIEWS_SCHEMA).coalesce(
            1
        ).write.parquet(path, "append")
        self._current = (
            self._objects.join(
                self._spark.read.schema(_PROCESSED_VIEWS_SCHEMA).parquet(path),
                OBJECT_NAME_COLUMNS,
                "left",
            )
            .filter(F.isnull(readable) | readable)
            .withColumn(
                "table_type", F.when(readable, "TABLE").otherwise(F.col("table_type"))
            )
        )

    def _open_input(self, *name: str) -> DataFrame:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._path(name))
        if path.getFileSystem(self._spark._jsc.hadoopConfiguration()).exists(path):
            return self._spark.read.parquet(self._path(name))
        return self._open_table(*name)

    def _path(self, name: Name) -> str:
        return f"{self._folder}/{sha256(repr(name).encode()).hexdigest()}"
