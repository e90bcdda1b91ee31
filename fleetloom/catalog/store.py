"""A warehouse catalog persisted as three tables, with the write operations used by a sync."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.common import timestamp_ntz_literal
from fleetloom.operators.joins import skew_join
from fleetloom.session import run_concurrently
from fleetloom.settings import STORAGE_LOCATION
from fleetloom.sources.schemas import ACCESS_ENTRIES, DATASETS, OBJECTS, SCHEMAS
from fleetloom.sources.scratch import new_scratch_path
from fleetloom.sources.stored import StoredTable
from fleetloom.sources.tables import read_table
from fleetloom.views.references import OBJECT_NAME_COLUMNS


class Catalog:
    """Datasets, objects and access entries stored in ``folder``, modified on behalf of ``project``.

    Each change has a label that acts as an idempotency key. Tables skip labels they have already
    recorded, so an interrupted run is safe to retry. The tables are partitioned by project, and a
    change never rewrites another project's files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        project: str,
        storage_location: str = STORAGE_LOCATION,
    ):
        self.spark = spark
        self.folder = folder
        self.project = project
        self.storage_location = storage_location
        self._tables = {
            name: StoredTable(spark, f"{folder}/{name}", SCHEMAS[name], "project")
            for name in (DATASETS, OBJECTS, ACCESS_ENTRIES)
        }
        self.datasets, self.objects, self.entries = self._tables.values()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        project: str,
        store: str | None,
        storage_location: str = STORAGE_LOCATION,
    ) -> "Catalog":
        """Open a catalog in ``store`` or a new folder. Import missing tables from ``data_dir``."""
        catalog = cls(
            spark,
            store or new_scratch_path(spark, "catalog"),
            project,
            storage_location,
        )
        import_tasks = [
            partial(
                table.replace,
                read_table(spark, data_dir, name),
                "import",
                shuffle=False,
            )
            for name, table in catalog._tables.items()
            if not table.version()
        ]
        run_concurrently(spark, *import_tasks)
        return catalog

    def labels(self) -> set[str]:
        """Return the labels of all changes committed to at least one table."""
        return {label for table in self._tables.values() for label in table.labels()}

    def create_datasets(self, datasets: DataFrame, label: str) -> None:
        """Create the datasets listed in the ``dataset`` column. They must not already exist."""
        location = F.lit(self.storage_location).alias("storage_location")
        _append_idempotent(
            self.datasets, label, self._named(datasets, "dataset").select("*", location)
        )

    def upsert_views(self, views: DataFrame, label: str) -> None:
        """Create or replace the views given by ``dataset``, ``view_name`` and ``sql_text``."""
        updates = self._named(views, "dataset", "view_name", "sql_text").toDF(
            *OBJECT_NAME_COLUMNS, "view_query"
        )
        metadata_columns = {
            "table_type": F.lit("VIEW"),
            "modified_at": timestamp_ntz_literal(datetime.now(UTC)),
        }
        self._rewrite(
            self.objects,
            label,
            lambda df: df.join(updates, OBJECT_NAME_COLUMNS, "left_anti").unionByName(
                updates.withColumns(metadata_columns)
            ),
        )

    def drop_views(self, views: DataFrame, label: str) -> None:
        """Drop the views given by ``dataset`` and ``view_name`` without revoking their grants."""
        names = self._named(views, "dataset", "view_name").toDF(*OBJECT_NAME_COLUMNS)
        self._rewrite(
            self.objects,
            label,
            lambda df: df.join(names, OBJECT_NAME_COLUMNS, "left_anti"),
        )

    def add_grants(self, grants: DataFrame, label: str) -> None:
        """Grant each view (``dataset``, ``view_name``) read access to its target dataset.

        The target dataset can belong to any project.
        """
        view_ref = F.struct(
            F.lit(self.project).alias("project"), "dataset", "view_name"
        )
        entries = grants.select(
            "target_project", "target_dataset", F.lit("view"), view_ref
        )
        entries = entries.toDF("project", "dataset", "entity_type", "view_ref")
        _append_idempotent(self.entries, label, entries.to(SCHEMAS[ACCESS_ENTRIES]))

    def drop_datasets(self, datasets: DataFrame, label: str) -> None:
        """Drop the datasets in the ``dataset`` column, including their objects and access entries.

        The datasets are deleted last so that an interruption leaves no orphaned objects or entries.
        """
        names = self._named(datasets, "dataset")
        join_keys = ["project", "dataset"]
        for table in (self.objects, self.entries, self.datasets):
            self._rewrite(
                table,
                label,
                partial(skew_join, other=names, keys=join_keys, how="left_anti"),
            )

    def _named(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(F.lit(self.project).alias("project"), *columns)

    def _rewrite(
        self,
        table: StoredTable,
        label: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        if label not in table.labels():
            table.replace(
                transform(table.read([self.project])),
                label,
                [self.project],
                shuffle=False,
            )


def _append_idempotent(table: StoredTable, label: str, df: DataFrame) -> None:
    if label not in table.labels():
        table.append(df, label)
