"""Tests that directory trees round-trip exactly, regardless of their file names."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from fleetloom.sources.file_tree import read_tree, write_tree
from fleetloom.sources.schemas import SCHEMAS, SQL_FILES
from tests.support import collect_sorted_rows


def test_round_trip_preserves_special_paths_and_contents(spark, tmp_path):
    files = {
        "a/_hidden.sql": "select 1\r\n",
        "a/.dot/empty.sql": "",
        "x=1/100% [a]{b}*+c:d.sql": "\N{BOM}-- é\x00",
        "root.sql": "select 2",
    }
    root = tmp_path / "the tree"
    write_tree(
        spark.createDataFrame(list(files.items()), SCHEMAS[SQL_FILES]), str(root)
    )
    assert {path: (root / path).read_bytes().decode() for path in files} == files
    assert collect_sorted_rows(read_tree(spark, str(root))) == sorted(files.items())


def test_non_sql_files_and_empty_directories_are_listed_but_not_read(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "logo.png").write_bytes(b"\xff\xfe")
    assert collect_sorted_rows(read_tree(spark, str(tmp_path))) == [
        ("docs/logo.png", None),
        ("empty/", None),
    ]


def test_missing_root_raises_instead_of_returning_empty_tree(spark, tmp_path):
    assert collect_sorted_rows(read_tree(spark, str(tmp_path))) == []
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_tree(spark, str(tmp_path / "mistyped")).collect()


def test_write_rejects_existing_root_and_path_traversal(spark, tmp_path):
    traversal_df = spark.createDataFrame([("a/../../out.sql", "")], SCHEMAS[SQL_FILES])
    with pytest.raises(FileExistsError):
        write_tree(traversal_df, str(tmp_path))
    with pytest.raises(Py4JJavaError, match="Not a plain relative path"):
        write_tree(traversal_df, str(tmp_path / "tree"))
    assert not (tmp_path / "out.sql").exists()
