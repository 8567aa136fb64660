"""Tests for read volume, shuffle volume and task skew when tables are too large to broadcast."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, expr, lit, sha2

from starcube.cleaning.job import StagingPaths, clean_raw
from starcube.loading import job, revise
from starcube.loading.convert import get_loadable_rows
from starcube.loading.preflight import reconcile
from starcube.model import BAGS, PRODUCT
from starcube.quality.repair import repair
from starcube.queries import QUERIES
from starcube.session import settings
from starcube.sources.scratch import materialize
from starcube.sources.tables import TableFolder
from starcube.sources.warehouse import Warehouse
from starcube.streaming.resent import ResendDeduplicator
from tests.support import make_df, raw_row, staged_row, write_tables

NUM_TASKS = 16
NUM_ROWS = 90_000
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": str(NUM_TASKS),
    "spark.sql.autoBroadcastJoinThreshold": "30k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@dataclass
class JobMetrics:
    """Input row count, shuffle rows read per task in each stage, and shuffle bytes written."""

    rows_read: int
    shuffles: list[list[int]]
    bytes_shuffled: int = 0

    @property
    def rows_shuffled(self) -> int:
        return sum(map(sum, self.shuffles))


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        result = action()
        if isinstance(result, DataFrame):
            result.write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    metrics = JobMetrics(0, [])
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for info in jobs for stage_id in info.stageIds}:
        tasks = sc._jsc.sc().statusStore().taskList(stage_id, 0, 1000)
        task_metrics = [tasks.apply(n).taskMetrics().get() for n in range(tasks.size())]
        metrics.rows_read += sum(
            task.inputMetrics().recordsRead() for task in task_metrics
        )
        metrics.shuffles.append(
            [task.shuffleReadMetrics().recordsRead() for task in task_metrics]
        )
        metrics.bytes_shuffled += sum(
            task.shuffleWriteMetrics().bytesWritten() for task in task_metrics
        )
    return metrics


@pytest.fixture(scope="module")
def session(spark):
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)
    return large_data_session


def staged(spark, array_expr, batch_id=1):
    """Build one staged row per array element, used as the first column of its product and bags keys."""
    template_df = make_df(
        spark, "staged_sales", [staged_row(batch_id=batch_id)]
    ).coalesce(1)
    df = template_df.withColumn("n", explode(expr(array_expr)))
    key_col = col("n").cast("string")
    return df.withColumns({"plu_code_4046": key_col, "small_bags": key_col}).drop("n")


@pytest.fixture(scope="module")
def skewed(session, tmp_path_factory):
    """Write single-file tables where a third of the facts and staged rows share one hot key."""
    folder = tmp_path_factory.mktemp("skewed")
    write_tables(
        folder,
        dim_date=[(1, date(2017, 1, 1))],
        dim_type=[(1, "1")],
        dim_region=[(1, "Boston")],
    )
    # The remaining rows come in pairs, so there are too many duplicate groups to broadcast.
    key_expr = "IF(id % 3 = 0, 0, id DIV 3 + 1)"
    ids_df = session.range(NUM_ROWS, numPartitions=1)
    tables = {
        "fact_sales": ids_df.selectExpr(
            "id AS sale_id",
            *(f"1L AS {name}_id" for name in ("date", "type", "region", "city")),
            *(f"{key_expr} AS {name}_id" for name in ("product", "bags")),
            "CAST(1.5 AS decimal(10,2)) AS average_price",
            "CAST(100 AS decimal(10,2)) AS total_volume",
        ),
        "dim_product": ids_df.selectExpr("id", "id", "2L", "3L").toDF(
            PRODUCT.id, *PRODUCT.key
        ),
        "dim_bags": ids_df.selectExpr("id", "id", "5L", "6L").toDF(BAGS.id, *BAGS.key),
        "staged_sales": staged(
            session, f"transform(sequence(0, {NUM_ROWS - 1}), id -> {key_expr})"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet", mode="overwrite")
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "bag_share",
        "product_mix",
        "volume_balance",
        "repeated_facts",
        "resolve_keys",
        "product_ids",
        "already_loaded_rows",
        "load_facts_known_members",
    ],
)
def test_large_shuffles_have_at_most_2x_task_skew(session, skewed, name):
    metrics = collect_job_metrics(session, lambda: QUERIES[name](session, skewed))
    large_shuffles = [
        counts for counts in metrics.shuffles if sum(counts) >= NUM_ROWS / 3
    ]
    assert large_shuffles and all(
        max(counts) <= 2 * sum(counts) / NUM_TASKS for counts in large_shuffles
    )


@pytest.mark.parametrize(
    ("name", "passes"),
    [("repeated_facts", 3.1), ("price_neighbours", 2.1), ("volume_balance", 4)],
)
def test_rows_read_stay_within_scan_budget(session, skewed, name, passes):
    assert (
        collect_job_metrics(session, lambda: QUERIES[name](session, skewed)).rows_read
        <= passes * NUM_ROWS
    )


def test_reconcile_small_batch_shuffles_facts_once_and_no_dimensions(session, skewed):
    batch_df = get_loadable_rows(staged(session, "sequence(1, 100)"), "batch_id")
    batch_df = materialize(batch_df.withColumn("row_id", col("small_bags")))
    metrics = collect_job_metrics(
        session, lambda: reconcile(batch_df, TableFolder(session, skewed))
    )
    assert (
        metrics.rows_shuffled <= 1.1 * NUM_ROWS and metrics.rows_read <= 4.1 * NUM_ROWS
    )


def test_cleaning_processes_each_raw_row_once(spark, tmp_path):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    raw_df = make_df(spark, "raw_sales", [raw_row()] * 10)
    clean_raw(
        raw_df.mapInArrow(count_rows, raw_df.schema), StagingPaths.inside(str(tmp_path))
    )
    assert rows_processed.value == 10


@pytest.mark.parametrize("add_members", [True, False])
def test_load_shuffle_does_not_grow_with_warehouse_size(session, add_members):
    def measure_shuffle_rows(history_size):
        warehouse = Warehouse.for_trial(session)
        job.load(staged(session, f"sequence(1, {history_size})"), warehouse)
        batch_df = staged(session, "sequence(-9999, 10000)")
        options = job.LoadOptions(add_members=add_members)
        metrics = collect_job_metrics(
            session, lambda: job.load(batch_df, warehouse, options)
        )
        assert warehouse.facts().count() == history_size + (
            20_000 if add_members else 10_000
        )
        return metrics.rows_shuffled

    assert measure_shuffle_rows(200_000) <= 1.1 * measure_shuffle_rows(20_000)


def test_resend_deduplication_shuffle_does_not_grow_with_state_size(session, tmp_path):
    def measure_shuffle_rows(history_size):
        deduplicator = ResendDeduplicator(session, f"{tmp_path}/{history_size}")
        deduplicator.take_arrival(staged(session, f"sequence(1, {history_size})"), 0)
        batch_df = staged(session, "sequence(-9999, 10000)", batch_id=2)
        metrics = collect_job_metrics(
            session, lambda: deduplicator.take_arrival(batch_df, 1)
        )
        assert deduplicator.held().count() == 10_000
        assert (
            session.read.parquet(f"{deduplicator.folder}/digests").count()
            == history_size + 10_000
        )
        return metrics.rows_shuffled

    assert measure_shuffle_rows(200_000) <= 1.1 * measure_shuffle_rows(20_000)


def test_upsert_shuffle_does_not_grow_with_warehouse_size(session):
    def measure_shuffle_rows(history_size):
        warehouse = Warehouse.for_trial(session)
        job.load(staged(session, f"sequence(1, {history_size})"), warehouse)
        batch_df = staged(session, "sequence(1, 40000)")
        batch_df = batch_df.withColumn("total_volume", concat("small_bags", lit(".5")))
        with settings(session, {"spark.sql.autoBroadcastJoinThreshold": "300k"}):
            metrics = collect_job_metrics(
                session, lambda: revise.upsert(batch_df, warehouse)
            )
        assert warehouse.facts().count() == history_size
        assert warehouse.facts().where("total_volume <> 100").count() == 40_000
        return metrics.rows_shuffled

    assert measure_shuffle_rows(300_000) <= 1.1 * measure_shuffle_rows(60_000)


def test_repair_shuffles_facts_and_each_large_dimension_once(session):
    source = Warehouse.for_trial(session)
    target = Warehouse.for_trial(session)
    job.load(staged(session, f"concat(sequence(1, {NUM_ROWS}), array(1, 2))"), source)
    metrics = collect_job_metrics(session, lambda: repair(source, target))
    assert (
        target.facts().count() == NUM_ROWS and metrics.rows_shuffled <= 3.5 * NUM_ROWS
    )


def test_replay_does_not_shuffle_quarantined_payload(session):
    def measure_shuffle_bytes(payload):
        warehouse = Warehouse.for_trial(session)
        batch_df = staged(session, "sequence(1, 20000)").withColumn(
            "total_bags", payload
        )
        job.load(batch_df, warehouse, job.LoadOptions(add_members=False))
        job.load(staged(session, "sequence(1, 15000)"), warehouse)
        metrics = collect_job_metrics(session, lambda: revise.replay(warehouse))
        quarantined_df = warehouse.table("quarantine").select(*batch_df.columns)
        assert (
            quarantined_df.count() == 5000
            and quarantined_df.exceptAll(batch_df).isEmpty()
        )
        return metrics.bytes_shuffled

    # Query plans depend on file sizes, so neither synthetic payload can be highly compressible.
    short_payload = sha2("small_bags", 256)
    assert measure_shuffle_bytes(
        concat(short_payload, sha2("small_bags", 512))
    ) <= 1.1 * measure_shuffle_bytes(short_payload)


def test_selective_flatten_does_not_shuffle_full_dimensions(session, skewed):
    star = TableFolder(session, skewed)
    predicate = col("sale_id") < 100
    flattened_df = star.flatten_where(predicate, [PRODUCT, BAGS])
    assert (
        collect_job_metrics(session, lambda: flattened_df).rows_shuffled
        <= NUM_ROWS / 10
    )
    assert sorted(flattened_df.collect()) == sorted(
        star.flatten([PRODUCT, BAGS]).where(predicate).collect()
    )
