"""Test every job on synthetic edge-case tables, and test the command-line entry point."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetloom.cli import main
from fleetloom.llm.__main__ import JOBS
from fleetloom.sources.tables import table_path

TABLES = "documents", "labels", "benchmark", "pages", "embeddings"
# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = """
    id host path rule verdict allow trust good site n size kept rows title value query_id rank score
    secrets licenses contamination token_ids Accepted text_log_odds _site _found _0 a.b
""".split()


def _write(output_dir, sample_dir, transform):
    for name in TABLES:
        table = pq.read_table(table_path(sample_dir, name)).slice(0, 21)
        pq.write_table(transform(table), Path(table_path(str(output_dir), name)))
    return str(output_dir)


@pytest.fixture(scope="module")
def nulls_dir(tmp_path_factory, sample_dir):
    """Write tables with null non-ID columns, plus mixed-type columns with conflicting names."""

    def add_nulls_and_conflicting_columns(table):
        for index, field in list(enumerate(table.schema))[1:]:
            table = table.set_column(index, field, pa.nulls(len(table), field.type))
        values = [{"inner": [1]}, datetime(2024, 1, 1), "text"]
        for index, name in enumerate(CONFLICTING_COLUMN_NAMES):
            table = table.append_column(name, [[values[index % 3]] * len(table)])
        return table

    return _write(
        tmp_path_factory.mktemp("nulls"), sample_dir, add_nulls_and_conflicting_columns
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_null_rows_and_conflicting_columns(spark, nulls_dir, name):
    expected = 0 if name == "embedding_neighbours" else 21
    assert len(JOBS[name](spark, nulls_dir).collect()) == expected


def test_pipeline_drops_null_rows_and_preserves_columns(spark, nulls_dir):
    result = corpus_pipeline.run(spark, nulls_dir)
    assert result.isEmpty() and set(CONFLICTING_COLUMN_NAMES) < set(result.columns)


def test_cli_writes_output(spark, sample_dir, tmp_path):
    data_dir = _write(tmp_path, sample_dir, lambda table: table)
    main(["page_texts", data_dir, "--output", str(tmp_path / "out")], JOBS)
    assert pq.read_table(tmp_path / "out").num_rows == 21
