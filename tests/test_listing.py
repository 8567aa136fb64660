"""Tests for listing and reading large numbers of small files."""

from starcube.session import clone_session
from starcube.sources import files
from starcube.sources.extracts import read_lines
from starcube.streaming.arrivals import (
    StreamConfig,
    collect_file_paths,
    read_file_path_stream,
    await_queries,
)
from tests.test_scale import collect_job_metrics

NUM_FILES = 100
THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def land(folder):
    paths = [folder / f"market-{n}" / "extract.csv" for n in range(NUM_FILES)]
    for path in paths:
        path.parent.mkdir(parents=True)
        path.write_text("header\nrecord\n")
    return [str(path) for path in paths]


def test_batch_read_avoids_one_task_per_file(spark, tmp_path):
    paths = land(tmp_path)
    original_threshold = spark.conf.get(THRESHOLD_KEY)
    counts = []
    for source in (paths, str(tmp_path)):
        metrics = collect_job_metrics(
            spark, lambda s=source: counts.append(read_lines(spark, s).count())
        )
        assert max(map(len, metrics.shuffles)) < NUM_FILES
    assert (
        counts == [2 * NUM_FILES] * 2
        and spark.conf.get(THRESHOLD_KEY) == original_threshold
    )


def test_streaming_read_avoids_one_task_per_file(spark, tmp_path):
    paths = land(tmp_path / "landing")
    original_threshold = spark.conf.get(THRESHOLD_KEY)
    seen_paths = []
    stream_df = read_file_path_stream(spark, f"{tmp_path}/landing")
    writer = StreamConfig(f"{tmp_path}/checkpoint").writer(stream_df, "names")
    query = writer.foreachBatch(
        lambda batch_df, _: seen_paths.extend(collect_file_paths(batch_df))
    ).start()
    await_queries(query)
    assert sorted(
        path.removeprefix("file:").lstrip("/") for path in seen_paths
    ) == sorted(path.lstrip("/") for path in paths)
    assert (
        stream_df.sparkSession is spark
        and spark.conf.get(THRESHOLD_KEY) == original_threshold
    )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < NUM_FILES
    )


def test_object_store_listing_uses_one_task_per_core(spark, monkeypatch):
    monkeypatch.setattr(files, "qualified", lambda _, path: path)
    num_cores = str(spark.sparkContext.defaultParallelism)
    assert files.listing_settings(spark, "s3a://made-up-bucket/landing") == {
        PARALLELISM_KEY: num_cores
    }


def test_cloned_session_inherits_parent_config(spark):
    parent = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    child = clone_session(parent, {THRESHOLD_KEY: "7"})
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (child.conf.get(THRESHOLD_KEY), parent.conf.get(THRESHOLD_KEY)) == (
        "7",
        "32",
    )
