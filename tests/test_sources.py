"""Tests for file sources, scratch directories, bucketed tables and snapshot tables."""

import itertools
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from starcube.model import STAGED_FIELDS, STAGED_HEADERS
from starcube.operators.joins import materialize_if_large, prefilter_lookup_table
from starcube.session import settings
from starcube.sources import files, scratch
from starcube.sources.buckets import BucketedTable
from starcube.sources.extracts import read_lines
from starcube.sources.snapshots import RETAINED_VERSIONS, SnapshotTable
from starcube.sources.staged import read_staged_csv, write_staged_csv
from tests.support import (
    NO_BROADCASTS,
    make_df,
    physical_plan,
    staged_row,
    row_multiset,
)


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long.csv": [f"line {n}" * (n % 4) for n in range(1, 2000)],
        "b.csv": ["", "a\rb"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes(("\ufeff" + "\r\n".join(lines) + "\r\n").encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        actual = read_lines(spark, str(tmp_path)).collect()
    assert sorted(
        (Path(file).name, line_no, line) for file, line_no, line in actual
    ) == sorted(
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    )


def test_staged_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate every three-character combination of characters that CSV tools often corrupt.
    values = [
        "".join(chars) for chars in itertools.product('",\\\n\r #\0é\ufeff', repeat=3)
    ]
    rows = [
        staged_row(sale_date=v, region_name=v, type_encoded=v)
        for v in [*values, "", "NA"]
    ]
    write_staged_csv(make_df(spark, "staged_sales", rows), str(tmp_path))
    expected = Counter(tuple(row[name] for name in STAGED_FIELDS) for row in rows)
    assert row_multiset(read_staged_csv(spark, str(tmp_path))) == expected


def test_external_staged_files_map_columns_by_header(spark, tmp_path):
    def write_csv(name, fields, line_ending, **overrides):
        header = ",".join(STAGED_HEADERS.get(field, field) for field in fields)
        record = ",".join(staged_row(**overrides)[field] for field in fields)
        (tmp_path / name).write_bytes(
            (header + line_ending + record + line_ending).encode()
        )

    write_csv("first one.csv", STAGED_FIELDS, "\n", region_name="A")
    write_csv("second [copy].csv", STAGED_FIELDS[::-1], "\r\n", region_name="B")
    write_csv(
        "100%.csv",
        (*STAGED_FIELDS, "city_name"),
        "\n",
        region_name="C",
        city_name="Salem",
    )
    actual_df = read_staged_csv(spark, str(tmp_path)).select(
        "region_name", "sale_date", "city_name"
    )
    sale_date = "2017-01-01"
    assert sorted(row_multiset(actual_df)) == [
        ("A", sale_date, None),
        ("B", sale_date, None),
        ("C", sale_date, "Salem"),
    ]


def test_read_staged_csv_rejects_missing_column(spark, tmp_path):
    (tmp_path / "short.csv").write_text("Date,region\n2017-01-01,Boston\n")
    with pytest.raises(ValueError, match="AveragePrice"):
        read_staged_csv(spark, str(tmp_path))


def test_write_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "delivery.csv").write_text("precious")
    spark.range(3).write.parquet(str(tmp_path / "input"))
    for target in (tmp_path, tmp_path / "delivery.csv", tmp_path / "input"):
        with pytest.raises(FileExistsError):
            files.write_output(spark.range(1), str(target))
    assert (tmp_path / "delivery.csv").read_text() == "precious"
    assert spark.read.parquet(str(tmp_path / "input")).count() == 3


def test_write_output_rejects_and_preserves_working_directory_of_another_job(
    spark, tmp_path
):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-0").write_text("precious")
    with pytest.raises(FileExistsError):
        files.write_output(spark.range(1), str(tmp_path))
    assert (tmp_path / "part-0").read_text() == "precious"


def test_write_output_can_be_retried_after_partial_write(spark, tmp_path):
    output_dir = tmp_path / "output"
    files.write_output(spark.range(1), str(output_dir))
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(1).select(
            raise_error("made-up failure").cast("int").alias("n")
        )
        files.write_output(failing_df, str(output_dir))
    (output_dir / "part-left-by-a-killed-task").write_text("made up")
    files.write_output(spark.range(3), str(output_dir))
    assert spark.read.parquet(str(output_dir)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["output"]


def test_released_scratch_deletes_only_directories_created_in_context(spark):
    outer_dir = scratch.create_scratch_folder(spark, "test")
    with scratch.released_scratch(spark):
        inner_dir = scratch.create_scratch_folder(spark, "test")
    assert files.exists(spark, outer_dir) and not files.exists(spark, inner_dir)


def test_missing_checkpoint_dir_raises_even_for_small_tables(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    for transform in (
        materialize_if_large,
        lambda df: prefilter_lookup_table(df, df, ["id"]),
    ):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            transform(spark.range(1))


@pytest.mark.parametrize("has_plain_files", [False, True])
def test_bucketed_table_preserves_layout_and_ignores_uncommitted_appends(
    spark, tmp_path, has_plain_files
):
    def make_table(num_buckets):
        return BucketedTable(spark, str(tmp_path), "id bigint", ["id"], num_buckets)

    if has_plain_files:
        spark.range(10).write.parquet(str(tmp_path), mode="append")
    else:
        make_table(3).append(spark.range(10))
    spark.range(5).write.parquet(
        f"{tmp_path}/_temporary/0/task_202001010000_0001_m_000000"
    )
    make_table(5).append(spark.range(10, 20))
    with settings(spark, NO_BROADCASTS):
        joined_df = make_table(7).read().join(spark.range(30), "id")
        assert sorted(joined_df.collect()) == [(n,) for n in range(20)]
        assert ("3 out of 3" in physical_plan(joined_df)) != has_plain_files


def test_temporary_folder_uses_scratch_root_and_preserves_siblings_on_cleanup(spark):
    sibling_dir = scratch.create_scratch_folder(spark, "test")
    with scratch.temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.startswith(scratch.get_scratch_root(spark))
        assert scratch.materialize(spark.range(3), temp_dir).count() == 3
    assert not files.exists(spark, temp_dir)
    assert files.exists(spark, sibling_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failed_snapshot_write_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.write(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(1).select(
            raise_error("made-up failure").cast("int").alias("n")
        )
        table.write(spark.range(5), notes=failing_df)
    assert table.read().count() == 2
    table.write(spark.range(7))
    assert table.read().count() == 7


def test_snapshot_table_prunes_only_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").write(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for end in range(2, RETAINED_VERSIONS + 4):
        table.upsert(spark.range(end - 2, end), ["id"])
    assert sorted(row_multiset(table.read()).elements()) == [
        (n,) for n in range(RETAINED_VERSIONS + 3)
    ]
    versions = sorted(int(path.name) for path in tmp_path.iterdir())
    assert versions[0] == 1 and len(versions) == RETAINED_VERSIONS + 1
