"""Price forecasting from date, region and type.

Log price is modeled as the sum of a type level, a region offset, a trend and annual seasonality.
All terms are fitted on monthly aggregates, which are computed in one pass over the facts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from starcube.models.features import (
    CALENDAR_FEATURES,
    PRIOR_FACTS,
    fact_weighted_mean,
    with_calendar_features,
)
from starcube.operators.joins import lookup, lookup_many, materialize_if_large
from starcube.operators.regression import LinearModel, fit_linear
from starcube.plans.cube import Source, open_cube
from starcube.sources.scratch import materialize

SERIES_KEYS = ("region_name", "type_name")
PREDICTED_DECIMALS = 4


def price_forecast(
    spark: SparkSession, source: Source, first_year: int = 2019
) -> DataFrame:
    """Return actual and predicted prices for facts from `first_year` on, training on earlier years.

    An unseen region or type falls back to the average. Predictions are clipped to the range of the
    monthly training prices, and are 0 if there is no training data.
    """
    cube = open_cube(spark, source).by(*SERIES_KEYS, "sale_year", "sale_month")
    training_cube = cube.between("sale_year", None, first_year - 1).where(
        col("average_price") > 0
    )
    cells = training_cube.facts().groupBy(*cube.levels)
    cells = cells.agg(
        count("*").alias("facts"), avg(log("average_price")).alias("log_price")
    )
    cells = materialize(with_calendar_features(cells, first_year))

    calendar_effect = _fit_calendar_model(cells).predict()
    residual = col("log_price") - calendar_effect
    global_level, min_log_price, max_log_price = cells.agg(
        fact_weighted_mean(residual), F.min("log_price"), F.max("log_price")
    ).first()
    type_levels_df = cells.groupBy("type_name").agg(
        fact_weighted_mean(residual).alias("level")
    )
    type_levels_df = materialize_if_large(type_levels_df)
    offset = fact_weighted_mean(residual - col("level"), PRIOR_FACTS).alias("offset")
    region_offsets_df = (
        lookup(cells, type_levels_df, ["type_name"]).groupBy("region_name").agg(offset)
    )
    region_offsets_df = materialize_if_large(region_offsets_df)

    scoring_df = with_calendar_features(
        cube.between("sale_year", first_year, None).facts(), first_year
    )
    lookup_tables = [
        (type_levels_df, ["type_name"]),
        (region_offsets_df, ["region_name"]),
    ]
    scoring_df = lookup_many(scoring_df, lookup_tables, "left", row_id="sale_id")
    if global_level is None:
        prediction = lit(0.0)
    else:
        log_prediction = (
            coalesce("level", lit(global_level))
            + zeroifnull("offset")
            + calendar_effect
        )
        clipped = least(
            greatest(log_prediction, lit(min_log_price)), lit(max_log_price)
        )
        prediction = F.round(exp(clipped), PREDICTED_DECIMALS)
    return scoring_df.select(
        "sale_id", "average_price", prediction.alias("predicted_price")
    )


def _fit_calendar_model(cells_df: DataFrame) -> LinearModel:
    """Fit trend and seasonality, centering each series so uneven coverage does not bias them."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    weight = col("facts")
    centered_cols = {
        name: col(name)
        - F.sum(col(name) * weight).over(series_window)
        / F.sum(weight).over(series_window)
        for name in (*CALENDAR_FEATURES, "log_price")
    }
    return fit_linear(
        cells_df.withColumns(centered_cols), CALENDAR_FEATURES, "log_price", "facts"
    )
