"""Demand models: price elasticity, seasonality clustering and volume forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log,
    map_from_entries,
    regr_slope,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from starcube.model import SUM_TYPE
from starcube.operators.clustering import cluster
from starcube.plans.cube import Source, open_cube
from starcube.sources.scratch import materialize

MONTHS = range(1, 13)


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the price elasticity of volume per region and type by log-log least squares.

    `elasticity` is the slope and `intercept` is the log volume at a price of 1. Both are null for a
    group with fewer than two distinct prices. Only facts with a positive price and volume are used.
    """
    group_cols = ("region_name", "type_name")
    cube = open_cube(spark, source).where(
        expr("average_price > 0 AND total_volume > 0")
    )
    log_df = (
        cube.by(*group_cols)
        .facts()
        .select(
            *group_cols, log("average_price").alias("x"), log("total_volume").alias("y")
        )
    )
    slope = when(F.min("x") < F.max("x"), regr_slope("y", "x"))
    return log_df.groupBy(*group_cols).agg(
        count("*").alias("facts"),
        slope.alias("elasticity"),
        (avg("y") - slope * avg("x")).alias("intercept"),
    )


def region_season_clusters(
    spark: SparkSession, source: Source, k: int = 4
) -> DataFrame:
    """Group the regions into `k` clusters by the share of their volume in each calendar month.

    Only positive volumes are used. `peak_month` is the month with the region's largest share, with
    ties going to the earliest month.
    """
    cube = open_cube(spark, source).where(col("total_volume") > 0)
    cells_df = cube.by("region_name", "sale_month").cells("total_volume")
    monthly_volumes = (
        when(col("sale_month") == month, col("total_volume")) for month in MONTHS
    )
    regions_df = cells_df.groupBy("region_name").agg(
        array(*(zeroifnull(F.max(volume)) for volume in monthly_volumes)).alias(
            "volumes"
        ),
        F.sum("total_volume").cast(SUM_TYPE).alias("total"),
    )
    profiles_df = regions_df.select(
        "region_name",
        array_position("volumes", array_max("volumes")).cast("int").alias("peak_month"),
        transform("volumes", lambda v: (v / col("total")).cast("double")).alias(
            "profile"
        ),
    )
    return cluster(materialize(profiles_df), "profile", k).drop("profile")


def volume_forecast(
    spark: SparkSession, source: Source, year: int = 2019, history_years: int = 3
) -> DataFrame:
    """Forecast each region's monthly volume for `year` from prior years, alongside the actuals.

    The model is a level per calendar month plus a linear trend, fitted by least squares. Months
    without facts are zero-filled, and forecasts below 1 are set to 0. Zero-filling gives every
    month a full history, so the fit has a closed form: the month's mean, extrapolated along a
    slope shared by all months.
    """
    if history_years < 2:
        raise ValueError("a trend needs at least two years of history")
    training_years = range(year - history_years, year)
    mean_year = sum(training_years) / history_years
    sum_of_squares = len(MONTHS) * sum(
        (past_year - mean_year) ** 2 for past_year in training_years
    )

    cube = (
        open_cube(spark, source)
        .measured("total_volume")
        .between("sale_year", training_years[0], year)
    )
    cells_df = cube.by("region_name", "sale_year", "sale_month").cells("total_volume")
    is_past = col("sale_year") < year
    volume = col("total_volume")
    monthly_df = cells_df.groupBy("region_name", "sale_month").agg(
        bool_or(is_past).alias("has_history"),
        F.sum(when(is_past, volume * (col("sale_year") - mean_year))).alias("moment"),
        struct(
            F.sum(when(is_past, volume)).alias("past"),
            F.max(when(~is_past, volume)).alias("sold"),
        ).alias("volumes"),
    )
    regions_df = monthly_df.groupBy("region_name").agg(
        bool_or("has_history").alias("has_history"),
        (zeroifnull(F.sum("moment")) / sum_of_squares).alias("slope"),
        map_from_entries(collect_list(struct("sale_month", "volumes"))).alias("months"),
    )

    month_volumes = try_element_at("months", "sale_month")
    level = zeroifnull(month_volumes["past"]).cast("double") / history_years
    forecast = level + col("slope") * (year - mean_year)
    return (
        regions_df.where("has_history")
        .withColumn("sale_month", explode(lit(list(MONTHS))))
        .select(
            "region_name",
            "sale_month",
            when(forecast >= 1, forecast).otherwise(0.0).alias("forecast_volume"),
            zeroifnull(month_volumes["sold"]).alias("actual_volume"),
        )
    )
