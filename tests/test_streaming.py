"""Tests for streaming jobs with incremental input, late data, restarts and micro-batch replay."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from starcube.cleaning.job import StagingPaths
from starcube.model import REGION
from starcube.session import settings
from starcube.sources.staged import read_cleaned
from starcube.sources.tables import TableFolder
from starcube.sources.warehouse import QUARANTINE
from starcube.streaming import ingest, totals
from starcube.streaming.arrivals import (
    StreamConfig,
    read_file_path_stream,
    read_parquet_stream,
    await_queries,
)
from starcube.streaming.resent import ResendDeduplicator
from tests.support import (
    HEADER,
    NO_BROADCASTS,
    arrow_table,
    raw_row,
    staged_row,
    row_multiset,
    write_tables,
)


class LandingZone:
    """A landing directory with its Parquet source stream and stream configuration."""

    def __init__(self, spark, folder, table_name):
        self.table = table_name
        self.folder = folder / "landing"
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), table_name)
        self.schedule = StreamConfig(str(folder / "checkpoint"))

    def land(self, *rows):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(self.table, rows), self.folder / file_name)


def crash_then_resume(start_query):
    """Let a made-up crash strike after a micro-batch is written but before it is recorded."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_foreach_batch(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, process_then_crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            await_queries(start_query())
    await_queries(start_query())


def sorted_rows(df, *columns):
    return sorted(row_multiset(df.select(*columns or "*")).elements())


def make_fact(date_id, region, volume):
    return {
        "sale_id": 1,
        "date_id": date_id,
        "region_id": region,
        "total_volume": volume,
    }


@pytest.fixture
def star(spark, tmp_path):
    dates = [(day, date(2017, 1, day)) for day in (1, 2, 3)]
    regions = [(1, "A"), (2, "B"), (3, "C")]
    return TableFolder(
        spark, write_tables(tmp_path / "star", dim_date=dates, dim_region=regions)
    )


def test_clean_stream_uses_fixed_label_encoding_and_resumes(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "raw_sales")
    staging = StagingPaths.inside(str(tmp_path))
    batches = [
        [raw_row(sale_year=2015)],
        [raw_row(), raw_row(), raw_row(type_name="bulk")],
        [
            raw_row(type_name="conventional"),
            raw_row(sale_date="never", type_name="bulk"),
        ],
    ]
    for rows, expected_codes in zip(
        batches, [[], [(1,), (1,)], [(0,), (1,), (1,)]], strict=True
    ):
        landing.land(*rows)
        await_queries(*ingest.clean_stream(landing.stream, staging, landing.schedule))
        assert (
            sorted_rows(read_cleaned(spark, staging.staged), "type_encoded")
            == expected_codes
        )
    reasons = sorted_rows(
        spark.read.parquet(staging.quarantine), "reason", "column_name"
    )
    assert reasons == [("bad_date", "sale_date"), ("unknown_type", "type_name")]


def test_replayed_batch_is_loaded_once_with_stable_surrogate_keys(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, tmp_path, "staged_sales")
    landing.land(staged_row(), staged_row(), staged_row(total_volume="lots"))
    crash_then_resume(
        lambda: ingest.load_stream(landing.stream, warehouse, landing.schedule)
    )
    landing.land(staged_row(), staged_row(region_name="Albany"))
    await_queries(ingest.load_stream(landing.stream, warehouse, landing.schedule))

    assert sorted_rows(warehouse.members(REGION)) == [(1, "Boston"), (2, "Albany")]
    assert row_multiset(warehouse.facts().select("region_id")) == {(1,): 3, (2,): 1}
    assert len(row_multiset(warehouse.facts().select("sale_id"))) == 4
    assert sorted_rows(warehouse.table(QUARANTINE), "total_volume") == [("lots",)]
    assert not any("None" in load.name for load in warehouse.load_log().collect())


def test_resent_rows_are_deduplicated_across_restarts(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "staged_sales")
    output_dir = str(tmp_path / "out")
    landing.land(staged_row(batch_id=1), staged_row(batch_id=1), staged_row(batch_id=2))
    crash_then_resume(
        lambda: ResendDeduplicator(spark, output_dir).start(
            landing.stream, landing.schedule
        )
    )
    landing.land(
        staged_row(batch_id=3),
        staged_row(batch_id=3, city_name=""),
        staged_row(batch_id=3, small_bags="04"),
    )
    deduplicator = ResendDeduplicator(spark, output_dir)
    await_queries(deduplicator.start(landing.stream, landing.schedule))
    assert sorted_rows(deduplicator.account()) == [(1, 2, 0), (2, 0, 1), (3, 2, 1)]


def test_rows_with_null_batch_id_are_quarantined_and_excluded_from_deduplication(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, "staged_sales")
    landing.land(
        staged_row(batch_id=None),
        staged_row(batch_id=None, sale_year="1"),
        staged_row(),
    )
    deduplicator = ResendDeduplicator(spark, str(tmp_path / "out"))
    await_queries(deduplicator.start(landing.stream, landing.schedule))
    assert (
        sorted_rows(deduplicator.account()) == [(1, 1, 0)]
        and deduplicator.unbatched().count() == 2
    )


def test_extracts_are_loaded_exactly_once_when_both_streams_crash(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    staging = StagingPaths.inside(str(tmp_path))
    stream_config = StreamConfig(str(tmp_path / "checkpoint"))
    landing_dir.mkdir()

    def start_clean_stream():
        return ingest.clean_extract_stream(
            read_file_path_stream(spark, str(landing_dir)), staging, stream_config
        )

    def start_load_stream():
        return ingest.load_file_stream(
            read_file_path_stream(spark, staging.staged), warehouse, stream_config
        )

    record_template = "0,2017-01-01,1.5,{},1,2,3,15,4,5,6,{},2017,Salem"
    for volume, column_order in ((10, 1), (20, -1)):
        lines = [
            HEADER,
            record_template.format(volume, "organic"),
            record_template.format(volume, "wild"),
        ]
        text = "\n".join(",".join(line.split(",")[::column_order]) for line in lines)
        (landing_dir / f"week {volume} [1].csv").write_text(text)
        crash_then_resume(start_clean_stream)
        crash_then_resume(start_load_stream)
    assert sorted_rows(warehouse.facts(), "total_volume") == [(10,), (20,)]
    quarantined_df = spark.read.parquet(staging.quarantine).where(
        "line_text LIKE '%wild%'"
    )
    assert sorted_rows(quarantined_df, "reason") == [("unknown_type",)] * 2


def test_monthly_totals_include_late_arriving_rows(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "staged_sales")
    job = totals.LiveMonthlyVolume(spark, str(tmp_path / "live"))
    landing.land(
        staged_row(), staged_row(sale_date="2019-12-01"), staged_row(average_price=None)
    )
    await_queries(job.start(landing.stream, landing.schedule))
    assert sorted_rows(job.read(), "sale_year", "facts") == [(2017, 1), (2019, 1)]

    landing.land(staged_row(average_price="2", staged_at=datetime(2025, 1, 1)))
    crash_then_resume(lambda: job.start(landing.stream, landing.schedule))
    assert sorted_rows(job.read()) == [
        ("Boston", 2017, 1, 2, 200, Decimal("1.75"), datetime(2025, 1, 1)),
        ("Boston", 2019, 12, 1, 100, Decimal("1.5"), datetime(2020, 1, 1)),
    ]


def test_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, "staged_sales")
    landing.land(staged_row())
    job = totals.LiveMonthlyVolume(spark, str(tmp_path / "live"), state_partitions=2)
    query = job.start(landing.stream, landing.schedule)
    await_queries(query)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_negative_volume_can_drop_region_from_top_k(spark, star, tmp_path):
    landing = LandingZone(spark, tmp_path, "fact_sales")
    job = totals.LiveTopRegions(spark, str(tmp_path / "live"))
    landing.land(
        make_fact(1, 1, 30),
        make_fact(1, 3, 20),
        make_fact(1, 2, 20),
        make_fact(9, 3, 99),
        make_fact(1, None, 99),
    )
    with settings(spark, NO_BROADCASTS):
        await_queries(job.start(landing.stream, star, landing.schedule, k=2))
    assert sorted_rows(job.read()) == [(2017, 1, "A", 30), (2017, 2, "B", 20)]

    landing.land(make_fact(2, 1, -15))
    crash_then_resume(lambda: job.start(landing.stream, star, landing.schedule, k=2))
    assert sorted_rows(job.read()) == [(2017, 1, "B", 20), (2017, 2, "C", 20)]


def test_late_arriving_fact_updates_subsequent_running_totals(spark, star, tmp_path):
    landing = LandingZone(spark, tmp_path, "fact_sales")
    job = totals.LiveCumulativeVolume(spark, str(tmp_path / "live"))
    landing.land(
        make_fact(1, 1, 1),
        make_fact(3, 1, 100),
        make_fact(3, 2, 7),
        make_fact(2, 2, None),
    )
    await_queries(job.start(landing.stream, star, landing.schedule))
    assert [row[3] for row in sorted_rows(job.read())] == [1, 101, 7]

    landing.land(make_fact(2, 1, 10), make_fact(1, 1, 1))
    crash_then_resume(lambda: job.start(landing.stream, star, landing.schedule))
    assert [row[2:] for row in sorted_rows(job.read())] == [
        (2, 2),
        (10, 12),
        (100, 112),
        (7, 7),
    ]
