"""Tests that scratch data is written to shared storage and survives loss of cached blocks."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fleetloom.sources.scratch import (
    checkpoint,
    materialise,
    new_scratch_path,
    get_scratch_root,
    tidy,
)
from tests.support import collect_sorted_rows


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session, "mart")
    second = new_scratch_path(session, "mart")
    assert first.startswith("hdfs:///shared/fleetloom/mart-") and first != second


def test_scratch_root_falls_back_to_local_dir_only_in_local_mode():
    assert Path(get_scratch_root(fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(fake_session("yarn", {}))


@pytest.mark.parametrize("save", [checkpoint, materialise])
def test_saved_dataframe_survives_source_deletion_and_unpersist(spark, tmp_path, save):
    source = tmp_path / "lines.txt"
    source.write_text("a\nb\na\n")
    saved_df = save(spark.read.text(str(source)).groupBy("value").count())
    source.unlink()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_rows(saved_df) == [("a", 2), ("b", 1)]


def fake_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_tidy_deletes_intermediate_files_and_preserves_inputs(spark):
    intermediate_dfs = []

    @tidy
    def duplicate_rows(df):
        intermediate_dfs.append(materialise(df.union(df)))
        return intermediate_dfs[0]

    def check_files_exist(df):
        return [Path(urlparse(path).path).exists() for path in df.inputFiles()]

    input_df = materialise(spark.range(3))
    assert duplicate_rows(input_df).count() == 6
    assert all(check_files_exist(input_df)) and not any(
        check_files_exist(intermediate_dfs[0])
    )
