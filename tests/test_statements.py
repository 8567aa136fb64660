"""Check that every deterministic query returns the same result as its reference SQL."""

import pytest

from starcube.queries import QUERIES
from starcube.statements import has_statement, load_statement
from tests.support import NO_BROADCASTS, assert_matches_sql, prefetch_case_results

ORDERED_QUERIES = {"top_regions", "cumulative_volume", "sorted_facts", "busiest_days"}
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# Together, these queries cover the execution path that each kind of join uses at scale.
SHUFFLE_QUERIES = [
    "csv_scan_raw",
    "extract_file_audit",
    "label_encode_saved",
    "resolve_keys",
    "already_loaded_rows",
    "load_batches_strict",
    "reload_year",
    "repeated_facts",
    "volume_balance",
    "star_export",
    "bag_share",
    "price_outliers",
]
NON_DEFAULT_SETTINGS = NO_BROADCASTS | {
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

CASES = [
    (name, dataset)
    for name in QUERIES_WITH_SQL
    for dataset in ("sample", "awkward", "empty")
]
CASES += [(name, "shuffled") for name in SHUFFLE_QUERIES]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, awkward, empty):
    non_default_session = spark.newSession()
    for key, value in NON_DEFAULT_SETTINGS.items():
        non_default_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample),
        "awkward": (spark, awkward),
        "empty": (spark, empty),
        "shuffled": (non_default_session, awkward),
    }

    def check_case(case):
        name, dataset = case
        session, data_dir = inputs[dataset]
        assert_matches_sql(
            QUERIES[name](session, data_dir),
            data_dir,
            load_statement(name),
            name in ORDERED_QUERIES,
        )

    yield from prefetch_case_results(request, check_case)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()
