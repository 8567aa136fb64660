"""Tests that deliveries resume after a crash and that a failed query does not roll back a load."""

import pytest
from pyspark.sql import DataFrameWriter

from starcube.sources import files
from starcube.sources.staged import read_staged_csv
from starcube.workflows import answers, delivery
from tests.support import make_df, raw_row, staged_row, write_tables


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*_):
    raise SimulatedCrash


def test_delivery_resumes_without_duplicating_facts(
    spark, warehouse, tmp_path, monkeypatch
):
    raw_df = make_df(spark, "raw_sales", [raw_row(), raw_row()]).coalesce(1)
    job = delivery.Delivery(raw_df, warehouse, str(tmp_path))
    job.run(["clean"])
    assert job.unfinished() == ("load", "report") and warehouse.facts().isEmpty()

    create_marker = files.create_marker
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            files,
            "create_marker",
            lambda session, path: (stop if "progress" in path else create_marker)(
                session, path
            ),
        )
        job.run()
    assert job.unfinished() == ("load", "report") and warehouse.facts().count() == 2

    monkeypatch.setattr(delivery, "clean_raw", stop)
    job.run()
    assert job.unfinished() == () and warehouse.facts().count() == 2
    assert (tmp_path / "report" / "_SUCCESS").exists()


def test_delivery_resumes_from_crash_after_each_write(
    spark, warehouse, tmp_path, monkeypatch
):
    original_save = DataFrameWriter.save
    crashed_paths = set()

    def save_then_crash_once(writer, path, *args, **kwargs):
        original_save(writer, path, *args, **kwargs)
        if path not in crashed_paths:
            crashed_paths.add(path)
            stop()

    monkeypatch.setattr(DataFrameWriter, "save", save_then_crash_once)
    job = delivery.Delivery(
        make_df(spark, "raw_sales", [raw_row()]), warehouse, str(tmp_path)
    )
    for pending_stages in (delivery.STAGES, ("report",)):
        with pytest.raises(SimulatedCrash):
            job.run()
        assert job.unfinished() == pending_stages
    job.run()
    assert (
        len(crashed_paths) == 3
        and job.unfinished() == ()
        and warehouse.facts().count() == 1
    )


def test_later_deliveries_preserve_label_encoding_and_reject_name_conflicts(
    spark, warehouse, tmp_path
):
    def run_delivery(name, *rows):
        raw_df = make_df(spark, "raw_sales", rows).coalesce(1)
        delivery.Delivery(raw_df, warehouse, f"{tmp_path}/{name}").run(
            ["clean", "load"]
        )

    conventional_row = raw_row(total_volume=10.0, type_name="conventional")
    run_delivery("first", raw_row(total_volume=1.0), conventional_row)
    for _ in range(2):
        run_delivery("second", raw_row(total_volume=500.0))
    with pytest.raises(ValueError, match="other rows"):
        run_delivery("second", raw_row(total_volume=501.0))

    totals_df = delivery.delivered_totals(warehouse).select(
        "type_label", "type_name", "total_volume"
    )
    expected = [("conventional", "0", 10), ("organic", "1", 1), ("organic", "1", 500)]
    assert sorted(totals_df.collect()) == expected
    assert (
        read_staged_csv(spark, f"{tmp_path}/second/staged").first().total_volume
        == "500"
    )


def test_delivery_rejects_unknown_stage(warehouse, tmp_path):
    with pytest.raises(ValueError, match="polish"):
        delivery.Delivery("anywhere", warehouse, str(tmp_path)).run(["polish"])


def test_failed_query_does_not_roll_back_load(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(answers, "trial_copy", lambda *_: warehouse)
    monkeypatch.setattr(answers, "standing_answers", stop)
    with pytest.raises(SimulatedCrash):
        answers.load_and_query(
            spark, write_tables(tmp_path, staged_sales=[staged_row()])
        )
    assert warehouse.facts().count() == 1
