"""Price reports by region, type and period. Means are exact and unweighted unless noted."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    percentile_approx,
    unix_date,
    when,
    zeroifnull,
)

from starcube.functions.numbers import exact_mean, exact_sum, mean_from_total, ratio
from starcube.model import CONVENTIONAL, MEASURES, ORGANIC
from starcube.operators.joins import lookup, materialize_if_large
from starcube.operators.quantiles import exact_quantiles
from starcube.operators.windows import with_adjacent_rows
from starcube.plans.cube import Source, open_cube
from starcube.reporting.standard import compare_prices

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def period_compare(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each region's quarterly mean price with its previous and next non-empty quarters."""
    return compare_prices(open_cube(spark, source), "sale_year", "sale_quarter")


def revenue_and_weighted_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and the volume-weighted and unweighted mean prices per region and year."""
    levels = ("region_name", "sale_year")
    revenue = F.sum(col("average_price") * col("total_volume"))
    volume = exact_sum("total_volume")
    facts = open_cube(spark, source).measured(*MEASURES).by(*levels).facts()
    return facts.groupBy(*levels).agg(
        volume.alias("total_volume"),
        revenue.alias("revenue"),
        ratio(revenue, volume).alias("weighted_price"),
        exact_mean("average_price").alias("avg_price"),
    )


def organic_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Return the organic price premium and organic volume share per region and month."""

    def measure_for_type(type_name: str, measure: str) -> Column:
        return when(col("type_name") == type_name, col(measure))

    levels = ("region_name", "sale_year", "sale_month")
    cube = (
        open_cube(spark, source)
        .measured(*MEASURES)
        .slice("type_name", CONVENTIONAL, ORGANIC)
    )
    cells = cube.by(*levels, "type_name").cells("avg_price", "total_volume")
    conventional_price = F.max(measure_for_type(CONVENTIONAL, "avg_price"))
    organic_price = F.max(measure_for_type(ORGANIC, "avg_price"))
    organic_volume = zeroifnull(F.sum(measure_for_type(ORGANIC, "total_volume")))
    return cells.groupBy(*levels).agg(
        conventional_price.alias("conventional_price"),
        organic_price.alias("organic_price"),
        (organic_price - conventional_price).alias("premium"),
        ratio(organic_volume, F.sum("total_volume")).alias("organic_share"),
    )


def moving_average_price(
    spark: SparkSession, source: Source, days: int = 28
) -> DataFrame:
    """Return the daily mean price and its trailing `days`-day moving average per region and type.

    The window includes the current day, and all facts have equal weight. It runs over daily
    aggregates, so its cost does not grow with a region's fact count.
    """
    series_keys = ("region_name", "type_name")
    cube = (
        open_cube(spark, source).measured("average_price").by(*series_keys, "sale_date")
    )
    window = (
        Window.partitionBy(*series_keys).orderBy("day_no").rangeBetween(1 - days, 0)
    )
    fact_count = F.sum("facts").over(window)
    return (
        cube.cells("facts", "price_sum")
        .withColumn("day_no", unix_date("sale_date"))
        .select(
            *series_keys,
            "sale_date",
            mean_from_total(col("price_sum"), col("facts")).alias("day_price"),
            fact_count.alias("trailing_facts"),
            mean_from_total(F.sum("price_sum").over(window), fact_count).alias(
                "trailing_price"
            ),
        )
    )


def price_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact's price with the previous and next prices for the same region and type."""
    keys = ("region_name", "type_name")
    fact_columns = ("sale_id", *keys, "sale_date", "average_price")
    facts = (
        open_cube(spark, source).by(*keys, "sale_date").facts().select(*fact_columns)
    )
    with_neighbours = with_adjacent_rows(
        facts,
        group=keys,
        order=["sale_date", "sale_id"],
        columns=["sale_date", "average_price"],
    )
    return with_neighbours.select(
        *fact_columns,
        col("previous.average_price").alias("previous_price"),
        col("next.average_price").alias("next_price"),
        datediff("sale_date", "previous.sale_date").alias("days_since_previous"),
    )


def price_outliers(spark: SparkSession, source: Source, spreads: int = 3) -> DataFrame:
    """Return facts priced more than `spreads` interquartile ranges below Q1 or above Q3.

    Quartiles are computed exactly per region, type and year.
    """
    keys = ("region_name", "type_name", "sale_year")
    facts = open_cube(spark, source).measured("average_price").by(*keys).facts()
    probabilities = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    quartiles = materialize_if_large(
        exact_quantiles(facts, keys, "average_price", probabilities)
    )

    lower = col("lower_quartile")
    upper = col("upper_quartile")
    margin = (upper - lower) * spreads
    bounds = quartiles.withColumns(
        {"lowest": lower - margin, "highest": upper + margin}
    )
    return (
        lookup(facts, bounds, keys, row_id="sale_id")
        .where("average_price NOT BETWEEN lowest AND highest")
        .select("sale_id", *keys, "average_price", *probabilities)
    )


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p10, p50 and p90 price per region and year using mergeable sketches."""
    levels = ("region_name", "sale_year")
    quantiles = {"price_p10": 0.1, "price_p50": 0.5, "price_p90": 0.9}
    estimates = percentile_approx(
        "average_price", list(quantiles.values()), QUANTILE_ACCURACY
    )
    facts = open_cube(spark, source).measured("average_price").by(*levels).facts()
    return facts.groupBy(*levels).agg(
        count("*").alias("priced_facts"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )
