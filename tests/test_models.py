"""Model tests against brute-force reference implementations or held-out years."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from starcube.models.demand import region_season_clusters, volume_forecast
from starcube.models.price_forecast import price_forecast
from starcube.models.price_index import price_index
from starcube.models.type_classifier import type_classifier
from starcube.sources.tables import STAR_SCHEMAS
from starcube.statements import expand_statement, load_statement
from tests.support import assert_matches_sql, run_sql, row_multiset, write_tables

TYPED_FACTS = "FROM {{regional_facts}} JOIN dim_type USING (type_id)"


def query_rows(folder, sql):
    return run_sql(folder, expand_statement(sql))[1]


def write_with_modified_later_facts(folder, output_dir, **overrides):
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in STAR_SCHEMAS
    }
    holdout_date_ids = {
        day["date_id"] for day in tables["dim_date"] if day["sale_date"].year >= 2019
    }
    facts = [
        fact | overrides if fact["date_id"] in holdout_date_ids else fact
        for fact in tables["fact_sales"]
    ]
    return write_tables(output_dir, **tables | {"fact_sales": facts})


@pytest.mark.parametrize("tables", ["small_sample", "awkward"])
def test_price_index_matches_full_least_squares_fit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = """SELECT city_id || '/' || type_id, sale_year * 100 + sale_month, ln(average_price)
             FROM {{calendar_facts}} WHERE average_price > 0 AND city_id + type_id IS NOT NULL"""
    markets, periods, log_prices = zip(*query_rows(folder, sql), strict=True)
    dummies = [
        np.array(values)[:, None] == np.unique(values) for values in (periods, markets)
    ]
    effects = np.linalg.lstsq(
        np.hstack(dummies)[:, 1:].astype(float), log_prices, rcond=None
    )[0]

    index_rows = sorted(price_index(spark, folder).collect())
    assert [row.facts for row in index_rows] == dummies[0].sum(axis=0).tolist()
    expected = 100 * np.exp([0, *effects[: len(index_rows) - 1]])
    assert [row.price_index for row in index_rows] == pytest.approx(expected, rel=1e-7)


def test_price_index_links_periods_only_through_shared_markets(spark, tmp_path):
    observations = [
        (1, 1, 1),
        (1, 2, 2),
        (2, 2, 50),
        (2, 3, 75),
        (3, 4, 9),
        (3, 5, 9),
        (1, 5, 0),
    ]
    facts = [
        {
            "sale_id": n,
            "city_id": city,
            "type_id": 1,
            "date_id": month,
            "average_price": price,
        }
        for n, (city, month, price) in enumerate(observations)
    ]
    date_rows = [(month, date(2017, month, 1)) for month in range(1, 6)]
    folder = write_tables(tmp_path, fact_sales=facts, dim_date=date_rows)
    index_rows = sorted(price_index(spark, folder).collect())
    assert [row.price_index for row in index_rows] == pytest.approx(
        [100, 200, 300, None, None]
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_season_clusters_converge_to_fixed_point(spark, request, tables):
    folder = request.getfixturevalue(tables)
    volumes = defaultdict(lambda: np.zeros(12))
    sql = """SELECT region_name, sale_month, sum(total_volume)
             FROM {{regional_facts}} WHERE total_volume > 0 GROUP BY ALL"""
    for region, month, volume in query_rows(folder, sql):
        volumes[region][month - 1] = volume
    profiles = {region: monthly / monthly.sum() for region, monthly in volumes.items()}

    rows = region_season_clusters(spark, folder).collect()
    assert sorted(row.region_name for row in rows) == sorted(profiles)
    assert {row.cluster_no for row in rows} == {1, 2, 3, 4}
    centroids = [
        np.mean(
            [profiles[row.region_name] for row in rows if row.cluster_no == cluster_no],
            axis=0,
        )
        for cluster_no in (1, 2, 3, 4)
    ]
    for row in rows:
        distances = np.linalg.norm(centroids - profiles[row.region_name], axis=1)
        assert row.peak_month == profiles[row.region_name].argmax() + 1
        assert row.distance == pytest.approx(distances[row.cluster_no - 1], abs=1e-9)
        assert row.distance <= distances.min() + 1e-9


@pytest.mark.parametrize("years", [2, 3])
def test_volume_forecast_matches_full_least_squares_fit(spark, small_sample, years):
    history = defaultdict(lambda: np.zeros(12 * years))
    for region, month, year, volume in query_rows(
        small_sample, load_statement("region_months")
    ):
        if 2019 - years <= year < 2019 and volume is not None:
            history[region][12 * (year - 2019 + years) + month - 1] = volume
    time_index = np.arange(12 * years + 12)
    design_matrix = np.column_stack(
        [time_index[:, None] % 12 == np.arange(12), time_index]
    )

    rows = volume_forecast(spark, small_sample, history_years=years).collect()
    assert len(rows) == 12 * len(history)
    for region, month, forecast, _ in rows:
        coefficients = np.linalg.lstsq(
            design_matrix[:-12], history[region], rcond=None
        )[0]
        expected = design_matrix[month - 13] @ coefficients
        assert forecast == pytest.approx(expected if expected >= 1 else 0)


@pytest.mark.parametrize("tables", ["small_sample", "sample"])
def test_price_forecast_outperforms_mean_baseline(spark, request, tables):
    folder = request.getfixturevalue(tables)
    ((mean_price,),) = query_rows(
        folder, f"SELECT avg(average_price) {TYPED_FACTS} WHERE sale_year < 2019"
    )
    predictions_df = price_forecast(spark, folder).dropna().drop("sale_id")
    actual, predicted = np.array(predictions_df.collect(), dtype=float).T
    assert (
        np.abs(actual - predicted).mean() <= 0.65 * np.abs(actual - mean_price).mean()
    )


def test_price_forecast_is_finite_for_all_holdout_facts(spark, awkward):
    result = price_forecast(spark, awkward)
    sql = expand_statement(
        f"SELECT sale_id, average_price {TYPED_FACTS} WHERE sale_year >= 2019"
    )
    assert_matches_sql(result.drop("predicted_price"), awkward, sql)
    assert np.isfinite([row.predicted_price for row in result.collect()]).all()
    untrained_df = price_forecast(spark, awkward, first_year=1900)
    assert set(row_multiset(untrained_df.select("predicted_price"))) == {(0.0,)}


def test_holdout_prices_do_not_leak_into_predictions(spark, small_sample, tmp_path):
    modified_dir = write_with_modified_later_facts(
        small_sample, tmp_path, average_price=Decimal(99)
    )
    before, after = (
        price_forecast(spark, folder) for folder in (small_sample, modified_dir)
    )
    assert row_multiset(before.drop("average_price")) == row_multiset(
        after.drop("average_price")
    )


@pytest.mark.parametrize("tables", ["small_sample", "sample"])
def test_type_classifier_meets_holdout_accuracy_threshold(spark, request, tables):
    labelled_rows = (
        type_classifier(spark, request.getfixturevalue(tables)).dropna().collect()
    )
    assert (
        np.mean([row.type_name == row.predicted_type for row in labelled_rows]) >= 0.86
    )


@pytest.mark.parametrize("first_year", [1900, 2019])
def test_type_classifier_scores_all_holdout_and_unlabelled_facts(
    spark, awkward, first_year
):
    sql = """SELECT sale_id, type_name
             FROM {{calendar_facts}}
             LEFT JOIN (FROM dim_type WHERE type_name IN ('0', '1')) USING (type_id)
             WHERE average_price + total_volume IS NOT NULL"""
    sql = (
        expand_statement(sql) + f" AND (type_name IS NULL OR sale_year >= {first_year})"
    )
    result = type_classifier(spark, awkward, first_year)
    assert_matches_sql(result.drop("predicted_type"), awkward, sql)
    assert set(row_multiset(result.select("predicted_type"))) <= {("0",), ("1",)}


def test_holdout_labels_do_not_leak_into_predictions(spark, small_sample, tmp_path):
    modified_dir = write_with_modified_later_facts(small_sample, tmp_path, type_id=None)
    before, after = (
        type_classifier(spark, f).drop("type_name")
        for f in (small_sample, modified_dir)
    )
    assert row_multiset(before) == row_multiset(after)


@pytest.mark.parametrize(
    "model", [price_index, region_season_clusters, price_forecast, type_classifier]
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty).collect() == []
