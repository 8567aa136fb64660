"""Tests for the load job: surrogate keys, write modes, quarantine and failure recovery.

The rows built here, including the invalid ones, are synthetic.
"""

import shutil
from decimal import Decimal

import pytest
from pyspark.sql.functions import least

from starcube.loading import job, queries
from starcube.loading.job import LoadOptions
from starcube.loading.members import MemberLoader
from starcube.loading.trial import read_denormalized_facts, read_staged_rows
from starcube.model import CITY, DIMENSIONS, REGION, REQUIRED_DIMENSIONS, REQUIRED_IDS
from starcube.quality.integrity import check_constraints, unused_members
from starcube.session import settings
from starcube.sources.snapshots import SnapshotTable
from starcube.sources.tables import TableFolder
from starcube.sources.warehouse import QUARANTINE, Warehouse
from starcube.statements import load_statement
from tests.support import (
    assert_matches_sql,
    make_df,
    staged_row,
    row_multiset,
    write_tables,
)

DATASETS = ["sample", "awkward", "empty"]


def make_staged_batch(spark, *rows):
    return make_df(spark, "staged_sales", rows).coalesce(1)


def collect_dimension_members(warehouse):
    return {
        dimension: row_multiset(warehouse.members(dimension))
        for dimension in DIMENSIONS
    }


def assert_new_ids_follow_stored(id_pairs):
    """Assert that IDs are unique, stored IDs are unchanged and new IDs exceed all stored IDs.

    `id_pairs` holds a (stored ID or None, current ID) pair for every row of one table.
    """
    stored_ids = [stored_id for stored_id, _ in id_pairs if stored_id is not None]
    assert all(stored_id in (None, current_id) for stored_id, current_id in id_pairs)
    assert all(
        current_id > max(stored_ids, default=0)
        for stored_id, current_id in id_pairs
        if stored_id is None
    )
    assert len({current_id for _, current_id in id_pairs}) == len(id_pairs)


@pytest.mark.parametrize("tables", DATASETS)
def test_initial_load_stores_exactly_the_valid_rows(spark, warehouse, request, tables):
    folder = request.getfixturevalue(tables)
    staged_df = read_staged_rows(spark, folder)
    job.load(staged_df, warehouse)

    facts_df = read_denormalized_facts(warehouse)
    assert_matches_sql(
        facts_df.drop("sale_id", *REQUIRED_IDS), folder, load_statement("loaded_values")
    )
    assert facts_df.where(least("sale_id", *REQUIRED_IDS) < 1).isEmpty()
    assert facts_df.count() + warehouse.table(QUARANTINE).count() == staged_df.count()
    assert check_constraints(spark, warehouse).where("violations > 0").isEmpty()
    assert unused_members(spark, warehouse).isEmpty()


@pytest.mark.parametrize("tables", DATASETS)
def test_incremental_load_preserves_existing_facts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    facts_df = queries.load_star_incremental(spark, folder)
    assert_matches_sql(
        facts_df.drop("sale_id"), folder, load_statement("incremental_values")
    )
    assert_new_ids_follow_stored(facts_df.select("stored_sale_id", "sale_id").collect())


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.insert_if_absent, "merged_names"),
        (queries.insert_ignore_triples, "merged_triples"),
    ],
)
def test_merge_inserts_each_missing_member_once(
    spark, request, tables, query, expected
):
    folder = request.getfixturevalue(tables)
    merged_df = query(spark, folder)
    assert_matches_sql(merged_df.drop("member_id"), folder, load_statement(expected))
    rows = merged_df.select("table_name", "stored_id", "member_id").collect()
    for table in {row.table_name for row in rows}:
        assert_new_ids_follow_stored([row[1:] for row in rows if row[0] == table])


@pytest.mark.parametrize("tables", DATASETS)
def test_spelling_variants_map_to_one_member(spark, request, tables):
    folder = request.getfixturevalue(tables)
    spellings_df = queries.load_regions_folded(spark, folder)
    assert_matches_sql(
        spellings_df.drop("member_id"), folder, load_statement("folded_regions")
    )
    members = row_multiset(spellings_df.select("member_name", "stored_id", "member_id"))
    assert len({name for name, _, _ in members}) == len(members)
    assert_new_ids_follow_stored([id_pair for _, *id_pair in members])


def test_small_batch_resolves_keys_in_dimensions_too_large_to_broadcast(spark, sample):
    warehouse = Warehouse.for_trial(spark)
    job.copy_dimensions(TableFolder(spark, sample), warehouse, *REQUIRED_DIMENSIONS)
    batch_df = read_staged_rows(spark, sample).where("batch_id = 3")
    job.load(batch_df, warehouse)
    members_before = collect_dimension_members(warehouse)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        job.load(batch_df, warehouse)
    assert collect_dimension_members(warehouse) == members_before
    ids_by_load = [
        row_multiset(warehouse.facts().where(f"load_no = {n}").select(*REQUIRED_IDS))
        for n in (1, 2)
    ]
    assert ids_by_load[0] == ids_by_load[1] and ids_by_load[0]


def test_member_merge_assigns_dense_ids_and_is_idempotent(spark, warehouse):
    for names in ("ba", "acab", "acab"):
        batch_df = make_staged_batch(
            spark, *(staged_row(region_name=name) for name in names)
        )
        MemberLoader(warehouse, repeatable_ids=True).add(batch_df, REGION)
    assert row_multiset(warehouse.members(REGION)) == {
        (1, "a"): 1,
        (2, "b"): 1,
        (3, "c"): 1,
    }


def test_repeatable_ids_are_independent_of_input_partitioning(spark, small_sample):
    results = []
    for num_partitions in (1, 3):
        warehouse = Warehouse.for_trial(spark)
        staged_df = read_staged_rows(spark, small_sample).repartition(
            num_partitions, "small_bags"
        )
        job.load(staged_df, warehouse, LoadOptions(repeatable_ids=True))
        results.append(row_multiset(warehouse.facts()))
    assert results[0] == results[1]


def test_orphaned_foreign_key_is_not_reused_for_new_member(spark, warehouse, tmp_path):
    orphan_fact = {"sale_id": 5, "region_id": 2}
    folder = write_tables(tmp_path, fact_sales=[orphan_fact], dim_region=[(1, "A")])
    job.import_star(TableFolder(spark, folder), warehouse)
    job.load(make_staged_batch(spark, staged_row()), warehouse)
    assert row_multiset(warehouse.members(REGION)) == {(1, "A"): 1, (3, "Boston"): 1}
    with pytest.raises(ValueError, match="already has facts"):
        job.import_star(TableFolder(spark, folder), warehouse)


def test_city_id_is_null_when_city_name_is_null_or_empty(spark, warehouse):
    cities = ["Salem", "Salem", "", None]
    job.load(
        make_staged_batch(spark, *(staged_row(city_name=name) for name in cities)),
        warehouse,
    )
    assert row_multiset(warehouse.members(CITY)) == {(1, "Salem"): 1}
    assert row_multiset(warehouse.facts().select("city_id")) == {(1,): 2, (None,): 2}


def test_fold_regions_merges_case_and_accent_variants(spark, warehouse):
    batch_df = make_staged_batch(
        spark, *(staged_row(region_name=name) for name in ["Café", "CAFE", "cafe "])
    )
    job.load(batch_df, warehouse, LoadOptions(fold_regions=True))
    assert row_multiset(read_denormalized_facts(warehouse).select("region_name")) == {
        ("CAFE",): 2,
        ("cafe ",): 1,
    }


def test_rejected_rows_are_quarantined_with_raw_values_and_reason(spark, warehouse):
    invalid_row = staged_row(batch_id=2, small_bags="10.9", sale_date="soon")
    first_df = make_staged_batch(
        spark, staged_row(), invalid_row, staged_row(batch_id=2, small_bags="08")
    )
    job.load(first_df, warehouse, LoadOptions(whole_batches=True))
    members_before = collect_dimension_members(warehouse)
    second_df = make_staged_batch(
        spark, staged_row(small_bags="04"), staged_row(small_bags="08")
    )
    job.load(second_df, warehouse, LoadOptions(add_members=False))

    rejected_df = warehouse.table(QUARANTINE).select(
        "load_no", "reason", "bad_columns", "small_bags"
    )
    assert sorted(row_multiset(rejected_df).elements()) == [
        (1, "refused_batch", "", "08"),
        (1, "unloadable", "sale_date,small_bags", "10.9"),
        (2, "unresolved", "", "08"),
    ]
    assert collect_dimension_members(warehouse) == members_before
    (first_id, _), (second_id, _) = sorted(
        row_multiset(warehouse.facts().select("sale_id", "load_no"))
    )
    assert first_id < second_id


def test_overwriting_one_year_preserves_other_years(spark, warehouse):
    def make_row(sale_date, volume):
        return staged_row(sale_date=sale_date, total_volume=volume)

    job.load(
        make_staged_batch(
            spark, make_row("2017-01-01", "1"), make_row("2018-01-01", "2")
        ),
        warehouse,
    )
    facts_2017 = row_multiset(warehouse.facts().where("sale_year = 2017"))
    replacement_df = make_staged_batch(
        spark, make_row("2017-05-05", "3"), make_row("2018-05-05", "4")
    )
    for _ in range(2):
        job.load(replacement_df, warehouse, LoadOptions(mode="overwrite", year=2018))
    job.load(make_staged_batch(spark, make_row("2018-06-06", "5")), warehouse)

    assert row_multiset(warehouse.facts().where("sale_year = 2017")) == facts_2017
    assert sorted(row.total_volume for row in warehouse.facts().collect()) == [1, 4, 5]


def test_uncommitted_load_is_invisible_and_retry_reuses_its_members(spark, warehouse):
    batch_df = make_staged_batch(
        spark, staged_row(), staged_row(), staged_row(sale_date=None)
    )
    options = LoadOptions(name="january")
    first_attempt_only_df = make_staged_batch(spark, staged_row(sale_date="2016-01-01"))
    job.prepare_load(batch_df.union(first_attempt_only_df), warehouse, options)
    members_before = collect_dimension_members(warehouse)
    assert warehouse.facts().isEmpty() and warehouse.table(QUARANTINE).isEmpty()

    for _ in range(2):
        restarted = Warehouse(spark, warehouse.database)
        committed_load = job.load(batch_df, restarted, options)
        assert (committed_load.load_no, committed_load.abandoned) == (2, [1])
        assert (restarted.facts().count(), restarted.table(QUARANTINE).count()) == (
            2,
            1,
        )
    assert collect_dimension_members(warehouse) == members_before


def test_load_cannot_be_committed_twice(spark, warehouse):
    prepared_load = job.prepare_load(make_staged_batch(spark, staged_row()), warehouse)
    warehouse.commit(prepared_load)
    with pytest.raises(RuntimeError, match="not the next load"):
        warehouse.commit(prepared_load)


def test_commit_rewrites_only_recent_log_entries_and_loses_none_on_failure(
    warehouse, monkeypatch
):
    monkeypatch.setattr("starcube.sources.warehouse.RECENT_LOADS", 3)
    original_write = SnapshotTable.write
    row_counts = []

    def fail_third_write(table, df):
        row_counts.append(df.count())
        if len(row_counts) == 3:
            raise InterruptedError
        original_write(table, df)

    def commit_loads(*names):
        for name in names:
            warehouse.commit(warehouse.next_load(name))

    def get_logged_names():
        return "".join(sorted(row.name for row in warehouse.load_log().collect()))

    monkeypatch.setattr(SnapshotTable, "write", fail_third_write)
    with pytest.raises(InterruptedError):
        commit_loads("a", "b", "stopped")
    assert get_logged_names() == "ab"
    commit_loads(*"cdefg")
    assert (get_logged_names(), max(row_counts), warehouse.last_load().name) == (
        "abcdefg",
        3,
        "g",
    )
    assert [warehouse.find_load(name).load_no for name in "adg"] == [1, 4, 7]
    assert warehouse.find_load("stopped") is None


def test_stale_task_files_from_killed_append_are_not_committed(spark, tmp_path):
    warehouse = Warehouse(spark, "killed_append", str(tmp_path / "star"))
    spark.sql("SELECT 1L AS region_id, 'Lost' AS region_name").write.parquet(
        str(tmp_path / "task")
    )
    stale_task_dir = (
        tmp_path / "star/dim_region/_temporary/0/task_202001010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "task", stale_task_dir)

    MemberLoader(warehouse).add(make_staged_batch(spark, staged_row()), REGION)
    assert row_multiset(warehouse.members(REGION)) == {(1, "Boston"): 1}


def test_warehouse_reopens_without_metastore_and_supports_sql(spark, tmp_path):
    location = str(tmp_path / "it's a star")
    warehouse = Warehouse(spark, "first_catalog", location)
    job.load(make_staged_batch(spark, staged_row(), staged_row()), warehouse)
    job.prepare_load(make_staged_batch(spark, staged_row()), warehouse)

    Warehouse.existing(spark, "second_catalog", location)
    totals_df = spark.sql("""SELECT region_name, sum(total_volume)
           FROM second_catalog.fact_sales JOIN second_catalog.dim_region USING (region_id)
           GROUP BY region_name""")
    assert row_multiset(totals_df) == {("Boston", Decimal(200)): 1}


def test_writers_with_separate_catalogs_can_alternate_loads(spark, tmp_path):
    writer_a, writer_b = (
        Warehouse(spark, name, str(tmp_path)) for name in ("one_writer", "other_writer")
    )
    for writer, region in ((writer_a, "A"), (writer_b, "B"), (writer_a, "C")):
        job.load(make_staged_batch(spark, staged_row(region_name=region)), writer)
    facts_df = read_denormalized_facts(writer_a).select(
        "sale_id", "region_id", "region_name"
    )
    assert sorted(row_multiset(facts_df).elements()) == [
        (1, 1, "A"),
        (2, 2, "B"),
        (3, 3, "C"),
    ]


def test_rejects_invalid_names_locations_and_options(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="not a valid database name"):
        Warehouse(spark, "two words")
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, warehouse.database, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Warehouse.existing(spark, "nowhere", str(tmp_path))
    with pytest.raises(ValueError, match="unknown mode"):
        LoadOptions(mode="merge")
    with pytest.raises(ValueError, match="region_name"):
        job.load(make_staged_batch(spark, staged_row()).drop("region_name"), warehouse)
