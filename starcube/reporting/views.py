"""Simple views over the star schema, each built from a single cube or window operation.

They drill through to a cell's fact rows or aggregate them by one level, and serve as starting
points for new queries. `source` is a folder of tables, a star schema or a cube.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lag, lead

from starcube.model import MEASURES
from starcube.plans.cube import Cube, Source, open_cube
from starcube.reporting.standard import compare_prices


def fact_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact's measures and derived revenue."""
    revenue = col("average_price") * col("total_volume")
    return _select_fact_details(open_cube(spark, source).by()).withColumn(
        "revenue", revenue
    )


def dated_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return facts with a known date, including the date column."""
    return _select_fact_details(open_cube(spark, source).by("sale_date"))


def located_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return facts with a known region and date, including both columns."""
    return _select_fact_details(open_cube(spark, source).by("region_name", "sale_date"))


def sorted_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return facts with a known region and date, sorted by region, date and sale ID."""
    return located_facts(spark, source).orderBy("region_name", "sale_date", "sale_id")


def facts_of_year(spark: SparkSession, source: Source, year: int = 2018) -> DataFrame:
    """Return the facts for the given year."""
    return dated_facts(spark, open_cube(spark, source).slice("sale_year", year))


def facts_of_years(
    spark: SparkSession, source: Source, first_year: int = 2016, last_year: int = 2018
) -> DataFrame:
    """Return the facts from `first_year` to `last_year`, inclusive."""
    return dated_facts(
        spark, open_cube(spark, source).between("sale_year", first_year, last_year)
    )


def facts_of_region_year(
    spark: SparkSession, source: Source, region: str = "Boston", year: int = 2017
) -> DataFrame:
    """Return the facts for the given region and year."""
    return located_facts(
        spark, open_cube(spark, source).dice(region_name=region, sale_year=year)
    )


def volume_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the volume per type."""
    return open_cube(spark, source).by("type_name").cells("total_volume")


def price_by_region_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unweighted mean price per region and type."""
    return open_cube(spark, source).by("region_name", "type_name").cells("avg_price")


def volume_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Drill down from quarterly to monthly volume."""
    quarterly = open_cube(spark, source).by("sale_year", "sale_quarter")
    return quarterly.drill_down("sale_month").cells("total_volume")


def volume_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up each region's yearly volume across all years."""
    yearly = open_cube(spark, source).by("region_name", "sale_year")
    return yearly.roll_up("sale_year").cells("total_volume")


def facts_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count all facts and facts with a price per calendar year."""
    return open_cube(spark, source).by("sale_year").cells("facts", "priced_facts")


def season_by_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume and mean price per calendar quarter, aggregated across all years."""
    return (
        open_cube(spark, source).by("sale_quarter").cells("total_volume", "avg_price")
    )


def season_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume and mean price per calendar month, aggregated across all years."""
    return open_cube(spark, source).by("sale_month").cells("total_volume", "avg_price")


def busiest_days(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top `k` days by volume, breaking ties by earliest date."""
    daily = open_cube(spark, source).by("sale_date").cells("total_volume")
    return daily.orderBy(desc_nulls_last("total_volume"), "sale_date").limit(k)


def volume_beside_previous(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each region's yearly volume with its previous non-empty year."""
    yearly = (
        open_cube(spark, source).by("region_name", "sale_year").cells("total_volume")
    )
    window = Window.partitionBy("region_name").orderBy("sale_year")
    return yearly.withColumn("previous_volume", lag("total_volume").over(window))


def volume_beside_next(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each region's yearly volume with its next non-empty year."""
    yearly = (
        open_cube(spark, source).by("region_name", "sale_year").cells("total_volume")
    )
    window = Window.partitionBy("region_name").orderBy("sale_year")
    return yearly.withColumn("next_volume", lead("total_volume").over(window))


def price_peaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the years in which a region's mean price exceeded both adjacent non-empty years."""
    prices = compare_prices(open_cube(spark, source), "sale_year")
    return prices.where("avg_price > previous_price AND avg_price > next_price")


def _select_fact_details(cube: Cube) -> DataFrame:
    return cube.facts().select("sale_id", *cube.levels, *MEASURES)
