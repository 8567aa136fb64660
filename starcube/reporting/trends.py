"""Volume trends. All window functions here run over aggregated cells, never over fact rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    lag,
    lead,
    quarter,
    rank,
    when,
    year,
)

from starcube.functions.numbers import exact_sum, ratio
from starcube.loading.convert import get_loadable_rows
from starcube.model import SUM_TYPE
from starcube.plans.cube import Source, open_cube
from starcube.sources.tables import read_table


def region_rank_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's volume rank and share per year, with its prior-year rank."""
    cube = (
        open_cube(spark, source).measured("total_volume").by("sale_year", "region_name")
    )
    year_window = Window.partitionBy("sale_year")
    ranked = cube.cells("total_volume").withColumns(
        {
            "volume_rank": rank().over(year_window.orderBy(desc("total_volume"))),
            "volume_share": ratio(
                col("total_volume"), F.sum("total_volume").over(year_window)
            ),
        }
    )
    return ranked.withColumn(
        "previous_rank", _prior_year_value("volume_rank", "region_name")
    )


def volume_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's monthly volume, year-to-date total and year-over-year ratio."""
    cube = open_cube(spark, source).measured("total_volume")
    monthly = cube.by("region_name", "sale_year", "sale_month").cells("total_volume")
    ytd_window = Window.partitionBy("region_name", "sale_year").orderBy("sale_month")
    return monthly.withColumns(
        {
            "year_to_date": F.sum("total_volume").over(ytd_window).cast(SUM_TYPE),
            "previous_volume": _prior_year_value(
                "total_volume", "region_name", "sale_month"
            ),
        }
    ).withColumn("volume_ratio", ratio(col("total_volume"), col("previous_volume")))


def reporting_gaps(spark: SparkSession, source: Source, max_days: int = 7) -> DataFrame:
    """Find gaps where a city's consecutive reporting dates are more than `max_days` apart.

    Missing data distorts totals and comparisons. Cities with the same name are kept separate here.
    """
    facts = open_cube(spark, source).by("sale_date", "city_name").facts()
    dates = facts.select(
        "city_id", "city_name", col("sale_date").alias("last_date")
    ).distinct()
    window = Window.partitionBy("city_id").orderBy("last_date")
    return (
        dates.withColumn("next_date", lead("last_date").over(window))
        .withColumn("silent_days", datediff("next_date", "last_date") - 1)
        .where(col("silent_days") >= max_days)
        .select("city_id", "last_date", "next_date", "silent_days", "city_name")
    )


def restatements(staged: DataFrame) -> DataFrame:
    """Return each batch's added volume, running total and `is_final` per region and quarter."""
    quarter_keys = ("region_name", "sale_year", "sale_quarter")
    increments = (
        get_loadable_rows(staged, "batch_id")
        .withColumns(
            {"sale_year": year("sale_date"), "sale_quarter": quarter("sale_date")}
        )
        .groupBy(*quarter_keys, "batch_id")
        .agg(exact_sum("total_volume").alias("added_volume"))
    )
    window = Window.partitionBy(*quarter_keys).orderBy("batch_id")
    return increments.withColumns(
        {
            "volume_so_far": F.sum("added_volume").over(window).cast(SUM_TYPE),
            "is_final": lead("batch_id").over(window).isNull(),
        }
    )


def restated_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Show how late-arriving `staged_sales` rows restate regional quarterly volume per batch."""
    return restatements(read_table(spark, folder, "staged_sales"))


def _prior_year_value(column: str, *partition_keys: str) -> Column:
    """Return `column` for the previous calendar year, or null if that year is missing."""
    window = Window.partitionBy(*partition_keys).orderBy("sale_year")
    is_consecutive = lag("sale_year").over(window) == col("sale_year") - 1
    return when(is_consecutive, lag(column).over(window))
