"""Tests for the cleaning job's output. The malformed records are synthetic."""

from pathlib import Path

import pytest

from starcube.cleaning import job, queries
from starcube.model import RAW_COLUMNS
from starcube.sources.staged import read_cleaned
from starcube.sources.tables import read_table
from starcube.statements import load_statement
from tests.support import (
    HEADER,
    assert_matches_sql,
    make_df,
    raw_row,
    row_multiset,
    write_tables,
)

RECORD = "0,2017-01-01,1.5,10.9,1,2,3,15,4,5,6,organic,2017,Boston"


@pytest.fixture
def staging(tmp_path):
    return job.StagingPaths.inside(str(tmp_path))


def read_staged_lines(staging):
    part_files = sorted(Path(staging.staged).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def test_staged_files_have_header_omit_row_number_and_end_with_type_code(
    spark, staging
):
    raw_df = make_df(
        spark, "raw_sales", [raw_row(sale_date="03/04/2017", total_volume=-2.9)]
    )
    job.clean_raw(raw_df.coalesce(1), staging)
    assert read_staged_lines(staging) == [
        "Date,AveragePrice,Total Volume,4046,4225,4770,"
        "Total Bags,Small Bags,Large Bags,XLarge Bags,year,region,type_encoded",
        "2017-03-04,1.5,-2,1,2,3,16,4,5,6,2017,Boston,0",
    ]


def test_invalid_rows_are_quarantined_intact_and_rerun_overwrites_output(
    spark, staging
):
    invalid_row = raw_row(small_bags=float("inf"))
    rows = [
        raw_row(),
        raw_row(),
        invalid_row,
        raw_row(sale_year=2015),
        raw_row(row_no=None),
    ]
    job.clean_raw(make_df(spark, "raw_sales", rows), staging)
    quarantined_row = (
        "bad_volume",
        "small_bags",
        *(invalid_row[name] for name in RAW_COLUMNS),
    )
    assert row_multiset(spark.read.parquet(staging.quarantine)) == {quarantined_row: 1}
    assert read_cleaned(spark, staging.staged).count() == 2

    job.clean_raw(make_df(spark, "raw_sales", rows), staging, excluded_year=2017)
    assert row_multiset(read_cleaned(spark, staging.staged).select("sale_year")) == {
        (2015,): 1
    }
    assert spark.read.parquet(staging.quarantine).count() == 0


def test_missing_column_raises_before_any_write(spark, staging):
    with pytest.raises(ValueError, match="total_bags"):
        job.clean_raw(
            make_df(spark, "raw_sales", [raw_row()]).drop("total_bags"), staging
        )
    assert not Path(staging.staged).exists() and not Path(staging.quarantine).exists()


def test_saved_label_codes_are_stable_across_batches(spark, tmp_path):
    staging = job.StagingPaths(
        *(str(tmp_path / name) for name in ("staged", "quarantine", "codes"))
    )
    for type_names in (["organic", "wild"], ["organic", "wild", "bulk"]):
        rows = [
            raw_row(type_name=type_name, region_name=type_name)
            for type_name in type_names
        ]
        job.clean_raw(make_df(spark, "raw_sales", rows), staging)
    codes_df = read_cleaned(spark, staging.staged).select("region_name", "type_encoded")
    assert dict(codes_df.collect()) == {"organic": 1, "wild": 2, "bulk": 3}


def test_reencoding_with_extended_mapping_preserves_codes(spark, tmp_path):
    folder = write_tables(
        tmp_path / "in", raw_sales=[raw_row(), raw_row(type_name="bulk")]
    )
    for is_new in (True, False):
        encoded_df = queries.label_encode_saved(spark, folder, str(tmp_path / "codes"))
        actual = row_multiset(encoded_df.select("type_name", "type_encoded", "is_new"))
        assert actual == {("organic", 1, False): 1, ("bulk", 2, is_new): 1}


def test_clean_extract_folder_quarantines_errors_with_file_and_line_number(
    spark, staging, tmp_path
):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()
    bad_date = RECORD.replace("01-01", "02-30")
    (extracts_dir / "a.csv").write_text("\n".join([HEADER, RECORD, "", bad_date]))
    (extracts_dir / "b.csv").write_text(
        "\n".join([reverse_fields(HEADER), '"open', reverse_fields(RECORD)])
    )
    job.clean_extract_folder(spark, str(extracts_dir), staging)

    assert list(row_multiset(read_cleaned(spark, staging.staged)).values()) == [2]
    quarantined_rows = spark.read.parquet(staging.quarantine).collect()
    assert sorted((Path(file).name, *rest) for file, *rest in quarantined_rows) == [
        ("a.csv", 4, "bad_date", "sale_date", bad_date),
        ("b.csv", 2, "malformed", None, '"open'),
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_cleaned_extracts_match_reference_sql(spark, staging, request, tables):
    folder = request.getfixturevalue(tables)
    job.clean_extracts(read_table(spark, folder, "extract_lines"), staging)
    assert_matches_sql(
        read_cleaned(spark, staging.staged), folder, load_statement("cleaned_extracts")
    )


def test_rejected_file_stages_no_rows_and_does_not_block_other_files(spark, staging):
    lines_by_file = {
        1: [HEADER, RECORD, RECORD],
        2: [HEADER, RECORD.replace("organic", "bulk"), RECORD.replace("10.9", "many")],
    }
    lines = [
        (file_id, line_no, line)
        for file_id in lines_by_file
        for line_no, line in enumerate(lines_by_file[file_id])
    ]
    outcomes_df = job.clean_whole_files(make_df(spark, "extract_lines", lines), staging)
    assert sorted(row_multiset(outcomes_df)) == [
        (1, "staged", 2, 20),
        (2, "bad_number", 0, 0),
    ]
    assert row_multiset(read_cleaned(spark, staging.staged).select("type_encoded")) == {
        (0,): 2
    }
