"""Tests for quarantine replay, upserts of corrected records and star schema repair."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from starcube.loading import job, queries, revise
from starcube.loading.job import LoadOptions
from starcube.loading.members import MemberLoader
from starcube.model import FACT_COLUMNS, REGION
from starcube.quality.repair import repair, repair_star
from starcube.sources.tables import TableFolder
from starcube.sources.warehouse import QUARANTINE, Warehouse
from starcube.statements import load_statement
from tests.support import (
    assert_matches_sql,
    make_df,
    run_sql,
    staged_row,
    row_multiset,
    write_tables,
)


def make_staged_batch(spark, *rows):
    return make_df(spark, "staged_sales", rows).coalesce(1)


def stop(*_):
    raise RuntimeError("made-up crash")


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "values", "is_new"),
    [
        (queries.replay_quarantine, "replayed_values", "run_no IS NOT NULL"),
        (queries.upsert_facts, "upserted_values", "outcome = 'inserted'"),
    ],
)
def test_values_match_sql_and_new_ids_exceed_existing_max(
    spark, request, tables, query, values, is_new
):
    folder = request.getfixturevalue(tables)
    result = query(spark, folder)
    assert_matches_sql(result.drop("sale_id"), folder, load_statement(values))
    _, [(max_sale_id,)] = run_sql(folder, "SELECT max(sale_id) FROM fact_sales")
    new_ids = [row.sale_id for row in result.where(is_new).collect()]
    assert len({sale_id for sale_id in new_ids if sale_id > max_sale_id}) == len(
        new_ids
    )


def test_replay_loads_row_exactly_once_after_failed_commit(
    spark, warehouse, monkeypatch
):
    job.load(make_staged_batch(spark, staged_row(total_volume="1")), warehouse)
    salem_row = staged_row(region_name="Salem", total_volume="2")
    batch_df = make_staged_batch(
        spark, salem_row, staged_row(region_name="Dover"), staged_row(sale_date="soon")
    )
    job.load(batch_df, warehouse, LoadOptions(add_members=False))
    MemberLoader(warehouse).add(make_staged_batch(spark, salem_row), REGION)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(Warehouse, "commit", stop)
        revise.replay(warehouse)
    assert (warehouse.facts().count(), warehouse.table(QUARANTINE).count()) == (1, 3)

    for _ in range(2):
        revise.replay(warehouse)
        assert row_multiset(warehouse.facts().select("total_volume")) == {
            (1,): 1,
            (2,): 1,
        }
        quarantined_rows = row_multiset(
            warehouse.table(QUARANTINE).select("region_name", "reason")
        )
        assert quarantined_rows == {
            ("Dover", "unresolved"): 1,
            ("Boston", "unloadable"): 1,
        }


def test_replay_skips_rows_from_overwritten_year(spark, warehouse):
    job.load(
        make_staged_batch(spark, staged_row(total_volume="1")),
        warehouse,
        LoadOptions(add_members=False),
    )
    corrected_df = make_staged_batch(spark, staged_row(total_volume="2"))
    job.load(corrected_df, warehouse, LoadOptions(mode="overwrite", year=2017))
    revise.replay(warehouse)
    assert row_multiset(warehouse.facts().select("total_volume")) == {(2,): 1}


def test_upsert_rewrites_only_affected_years_and_is_idempotent(spark, warehouse):
    other_year_row = staged_row(sale_date="2016-01-01")
    initial_df = make_staged_batch(
        spark, staged_row(), staged_row(), staged_row(small_bags="9"), other_year_row
    )
    job.load(initial_df, warehouse)
    updates = [
        staged_row(batch_id=3, total_volume="5"),
        staged_row(batch_id=2, total_volume="999"),
    ]
    updates += [
        other_year_row,
        *[other_year_row | {"region_name": "Salem", "total_volume": "7"}] * 2,
    ]
    for _ in range(2):
        revise.upsert(make_staged_batch(spark, *updates), warehouse)
        facts = sorted(
            warehouse.facts().select("sale_id", "total_volume", "load_no").collect()
        )
        assert facts == [(1, 5, 2), (2, 5, 2), (3, 100, 2), (4, 100, 1), (5, 7, 2)]


def test_repair_keeps_or_quarantines_every_fact_and_is_idempotent(
    spark, warehouse, awkward
):
    source = TableFolder(spark, awkward)
    changes = repair(source, warehouse).where("action = 'moved'").collect()
    remapped_region_ids = {row.row_id: row.kept_id for row in changes}
    expected = Counter(
        tuple(
            (
                fact.asDict()
                | {"region_id": remapped_region_ids.get(fact.sale_id, fact.region_id)}
            ).values()
        )
        for fact in source.facts().collect()
    )
    quarantined_df = spark.read.parquet(f"{warehouse.location}/repair_quarantine").drop(
        "reason"
    )
    assert (
        row_multiset(warehouse.facts().select(*FACT_COLUMNS))
        + row_multiset(quarantined_df)
        == expected
    )
    assert not quarantined_df.isEmpty() and repair_star(spark, warehouse).isEmpty()


def test_upsert_matches_duplicate_natural_keys_and_logs_previous_values(
    spark, warehouse, tmp_path
):
    price, volume = Decimal("1.5"), Decimal(100)
    folder = write_tables(
        tmp_path / "star",
        dim_date=[(1, date(2017, 1, 1))],
        dim_type=[(1, "1")],
        dim_region=[(1, "Boston"), (2, "Boston")],
        dim_product=[(1, 1, 2, 3), (7, 1, 2, 3)],
        dim_bags=[(1, 4, 5, 6)],
        fact_sales=[
            (1, 1, 7, 1, 2, 1, None, price, volume),
            (2, 1, 7, 1, 1, 1, None, None, None),
            (3, 1, 9, 1, 1, 1, None, price, volume),
        ],
    )
    job.import_star(TableFolder(spark, folder), warehouse)
    corrected_row = staged_row(total_volume="5", city_name="Lynn")
    updates_df = make_staged_batch(
        spark, corrected_row, staged_row(plu_code_4046="8", city_name="Salem")
    )
    revise.upsert(updates_df, warehouse, f"{tmp_path}/revised")
    facts_df = warehouse.facts().select(
        "sale_id", "product_id", "region_id", "total_volume"
    )
    assert sorted(facts_df.collect()) == [
        (1, 7, 2, 5),
        (2, 7, 1, 5),
        (3, 9, 1, 100),
        (4, 10, 1, 100),
    ]
    assert row_multiset(warehouse.table("dim_city")) == {(1, "Salem"): 1}
    previous_values_df = spark.read.parquet(f"{tmp_path}/revised")
    assert row_multiset(previous_values_df) == {
        (1, price, volume): 1,
        (2, None, None): 1,
    }


def test_fact_with_null_region_is_not_duplicate_of_orphaned_fact(spark, tmp_path):
    folder = write_tables(
        tmp_path, fact_sales=[{"sale_id": 1, "region_id": 9}, {"sale_id": 2}]
    )
    assert row_multiset(repair_star(spark, folder)) == {
        ("fact_sales", 1, "dangling", None): 1
    }
