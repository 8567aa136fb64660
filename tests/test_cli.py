"""CLI tests, run in-process against the test SparkSession."""

import shlex
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starcube.cli import main
from starcube.plans.cube import Cube
from starcube.sources.warehouse import Warehouse
from starcube.statements import load_statement
from starcube.streaming.totals import LiveMonthlyVolume
from tests.support import (
    HEADER,
    arrow_table,
    assert_matches_sql,
    raw_row,
    staged_row,
    row_multiset,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line):
        main(shlex.split(command_line))
        return capsys.readouterr().out

    return run_command


def test_clean_load_report_and_query(run, tmp_path):
    record_template = "0,{0}-01-01,1.5,{0}.9,1,2,3,15,4,5,6,organic,{0},Salem"
    records = [record_template.format(year) for year in (2015, 2016)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sales.csv").write_text("\n".join([HEADER, *records]))
    warehouse_args = f"--database from_command_line --location {tmp_path}/star"

    run(f"clean {tmp_path}/in {tmp_path}/staged --excluded-year 2016")
    for _ in range(2):
        assert "load 1 " in run(f"load {tmp_path}/staged {warehouse_args} --name once")
    run(f"report {tmp_path}/report {warehouse_args}")

    report = "".join(
        part.read_text() for part in sorted(tmp_path.glob("report/part-*"))
    )
    assert " ==== Drill Up Results ==== \n(2015, 2015.00)\n ====" in report
    assert "2015.00" in run(
        f"query dice_region_year {warehouse_args} --set region=Salem --set year=2015"
    )
    assert "2015.00" in run(
        f"cube {warehouse_args} --slice sale_year 2015 --slice sale_date 2015-01-01"
    )


@pytest.mark.parametrize(
    ("database", "commands"),
    [
        (
            "in_batch",
            ["clean {0}/in {0}/out/staged --parquet", "load {0}/out/staged {1}"],
        ),
        (
            "as_streams",
            [
                "stream-clean {0}/in {0}/out --checkpoint {0}/progress",
                "stream-load {0}/out/staged {1} --checkpoint {0}/progress",
            ],
        ),
    ],
)
def test_cleaned_output_can_be_loaded(spark, run, tmp_path, database, commands):
    (tmp_path / "in").mkdir()
    organic_only = arrow_table("raw_sales", [raw_row(average_price=1.1 + 0.1)])
    pq.write_table(organic_only, tmp_path / "in" / "rows.parquet")
    for command in commands:
        run(
            command.format(
                tmp_path, f"--database {database} --location {tmp_path}/star"
            )
        )
    cells_df = (
        Cube(Warehouse(spark, database)).by("type_name").cells("facts", "price_sum")
    )
    assert row_multiset(cells_df) == {("1", 1, Decimal("1.20")): 1}


def test_spreadsheet_export_with_city_column_supports_city_queries(run, tmp_path):
    record_template = (
        "{},x,0,{},1.1000000000000001,{},1,2,3,15,4,5,6,organic,2018,Salem"
    )
    records = [
        record_template.format("Chicago", "1/7/2018", "1.2345e4"),
        record_template.format("Chicago", "2018-01-14 00:00:00", "+5."),
        record_template.format("NA", "1/7/2018", "7"),
        record_template.format("Chicago", "1/7/2018", "1e30"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sheet.csv").write_text(
        "\n".join([f"city_name,a.note,{HEADER}", *records])
    )
    (tmp_path / "in" / "plain.csv").write_text(
        f"{HEADER}\n{records[0].removeprefix('Chicago,x,')}"
    )
    warehouse_args = f"--database from_spreadsheets --location {tmp_path}/star"
    format_args = (
        "--date-format M/d/yyyy --date-format 'yyyy-MM-dd HH:mm:ss' --any-number"
    )
    run(
        f"run {tmp_path}/in {tmp_path}/work {warehouse_args} {format_args} --extra-columns"
    )

    staged_csv = "".join(
        part.read_text() for part in tmp_path.glob("work/staged/part-*")
    )
    assert (
        ",region,a.note,city_name,type_encoded\n" in staged_csv
        and ",Salem,,,1\n" in staged_csv
    )
    assert "12350.00" in run(f"query city_months_of_year {warehouse_args}")
    assert "12350.00" in run(
        f"cube {warehouse_args} --slice city_name CHÍCAGO --fold-places"
    )
    assert "12350.00" not in run(f"cube {warehouse_args} --slice city_name CHÍCAGO")


def test_add_members_then_replay_and_upsert(run, tmp_path):
    batches = {
        "first": staged_row(),
        "second": staged_row(region_name="Salem"),
        "third": staged_row(total_volume="7"),
    }
    for name, row in batches.items():
        pq.write_table(arrow_table("staged_sales", [row]), tmp_path / name)
    warehouse_args = f"--database revised --location {tmp_path}/star"
    run(f"load {tmp_path}/first --parquet {warehouse_args}")
    run(f"load {tmp_path}/second --parquet --known-members {warehouse_args}")
    run(f"add-members {tmp_path}/second --parquet --to region {warehouse_args}")
    run(f"replay {warehouse_args}")
    run(f"upsert {tmp_path}/third --parquet {warehouse_args}")
    assert "107.00" in run(f"query volume_by_year {warehouse_args}")


def test_cube_command_writes_full_result(spark, run, small_sample, tmp_path):
    run(
        f"cube --tables {small_sample} --output {tmp_path} --by type_name sale_year sale_quarter"
        " --measures total_volume avg_price --slice region_name Boston California"
        " --between sale_date 2016-11-15 2018-02-15"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), small_sample, load_statement("cube_request")
    )


def test_max_files_splits_stream_into_micro_batches(spark, run, tmp_path):
    (tmp_path / "landing").mkdir()
    for name in ("a", "b"):
        pq.write_table(
            arrow_table("staged_sales", [staged_row()]), tmp_path / "landing" / name
        )
    stream_args = f"--checkpoint {tmp_path}/progress --max-files 1"
    run(f"stream-monthly {tmp_path}/landing {tmp_path}/live {stream_args}")
    monthly_volume = LiveMonthlyVolume(spark, f"{tmp_path}/live")
    assert (monthly_volume.table.version(), monthly_volume.read().first().facts) == (
        2,
        2,
    )


def test_source_data_query_requires_tables_option(run):
    with pytest.raises(SystemExit, match="needs --tables"):
        run("query clean_sales --database any")
