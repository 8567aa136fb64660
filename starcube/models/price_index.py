"""A monthly price index that is robust to high- or low-priced markets entering or leaving the data.

Log price is fitted with two-way fixed effects: one per market (a city and type) and one per month.
Each market's effect can be eliminated using only its own rows, so tasks reduce any number of
markets to one linear system with an equation per month. Only that system is collected and solved.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    get,
    log,
    struct,
)

from starcube.functions.columns import all_not_null, nested_literal
from starcube.plans.cube import Source, open_cube
from starcube.sources.scratch import materialize

MARKET_KEYS = ("city_id", "type_id")


def price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the index for each month with positive prices, with the earliest month as base 100.

    The index is null for a month that is not connected to the base month through shared markets.
    """
    month_cols = ("sale_year", "sale_month")
    cube = open_cube(spark, source).where(
        (col("average_price") > 0) & all_not_null(MARKET_KEYS)
    )
    cells_df = materialize(
        cube.by(*month_cols)
        .facts()
        .groupBy(*MARKET_KEYS, *month_cols)
        .agg(count("*").alias("facts"), F.sum(log("average_price")).alias("log_sum"))
        .withColumn("period", col("sale_year") * 12 + col("sale_month"))
    )
    periods = sorted(
        row.period for row in cells_df.select("period").distinct().collect()
    )
    effects = (
        _solve_period_effects(_build_normal_equations(cells_df, periods))
        if periods
        else []
    )

    index_values = [
        None if np.isnan(effect) else 100 * float(np.exp(effect)) for effect in effects
    ]
    position = array_position(
        nested_literal(periods, "array<int>"), col("period")
    ).cast("int")
    return (
        cells_df.groupBy(*month_cols, "period")
        .agg(F.sum("facts").alias("facts"))
        .withColumn(
            "price_index",
            get(nested_literal(index_values, "array<double>"), position - 1),
        )
        .drop("period")
    )


def _build_normal_equations(cells_df: DataFrame, periods: list[int]) -> np.ndarray:
    """Build the normal equations for the period effects as an augmented matrix `[A | b]`."""
    num_periods = len(periods)

    def eliminate_market_effects(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system = np.zeros((num_periods, num_periods + 1))
        for batch in batches:
            series = batch.column("series")
            period, fact_count, log_sum = (
                values.to_numpy() for values in series.flatten().flatten()
            )
            indices = series.value_parent_indices().to_numpy(), np.searchsorted(
                periods, period
            )
            counts, sums = np.zeros((2, len(series), num_periods))
            counts[indices], sums[indices] = fact_count, log_sum

            weights = counts / counts.sum(axis=1, keepdims=True)
            system[:, :num_periods] += np.diag(counts.sum(axis=0)) - weights.T @ counts
            system[:, num_periods] += sums.sum(axis=0) - weights.T @ sums.sum(axis=1)
        rows, columns = np.nonzero(system)
        yield pa.record_batch(
            {"row": rows, "column": columns, "value": system[rows, columns]}
        )

    # The collected list is bounded: a market has at most one cell per month, whatever its size.
    series = collect_list(struct("period", "facts", "log_sum")).alias("series")
    markets_df = cells_df.groupBy(*MARKET_KEYS).agg(series).select("series")
    terms_df = markets_df.mapInArrow(
        eliminate_market_effects, "row bigint, column bigint, value double"
    )

    augmented_matrix = np.zeros((num_periods, num_periods + 1))
    for row, column, value in terms_df.groupBy("row", "column").sum("value").collect():
        augmented_matrix[row, column] = value
    return augmented_matrix


def _solve_period_effects(augmented_matrix: np.ndarray) -> np.ndarray:
    """Solve for the period effects, fixing the first at 0. Periods not connected to it get NaN."""
    matrix = augmented_matrix[:, :-1]
    rhs = augmented_matrix[:, -1]
    connected = np.arange(len(matrix)) == 0
    while (
        reachable := connected | matrix[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = reachable

    free_indices = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return effects
