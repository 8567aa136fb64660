"""Standard volume and price queries by period, region and city.

`source` is a folder of tables, a star schema or a cube. Each query includes only facts with known
members in the dimensions it uses. Names are matched exactly, and cities with the same name are
aggregated together.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lag, lead

from starcube.model import SUM_TYPE
from starcube.operators.numbering import repeat_rows
from starcube.plans.cube import Cube, Source, open_cube

# Output column names for the standard reports.
HEADINGS = {
    "region_name": "Region",
    "city_name": "City",
    "sale_year": "Year",
    "sale_quarter": "Quarter",
    "sale_month": "Month",
    "total_volume": "TotalVolume",
    "avg_price": "AvgPrice",
    "previous_price": "AvgPricePrevYear",
    "next_price": "AvgPriceNextYear",
}


def volume_by_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Drill down from years to quarters and return the volume per quarter."""
    return _aggregate_volume(open_cube(spark, source).by("sale_year", "sale_quarter"))


def volume_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up to years and return the volume per year."""
    return _aggregate_volume(open_cube(spark, source).by("sale_year"))


def quarters_of_year(
    spark: SparkSession, source: Source, year: int = 2018
) -> DataFrame:
    """Return the volume per quarter for the given year."""
    return volume_by_quarter(spark, open_cube(spark, source).slice("sale_year", year))


def volume_by_year_range(
    spark: SparkSession, source: Source, first_year: int = 2016, last_year: int = 2018
) -> DataFrame:
    """Return the volume per year from `first_year` to `last_year`, inclusive."""
    cube = open_cube(spark, source).between("sale_year", first_year, last_year)
    return volume_by_year(spark, cube)


def dice_region_year(
    spark: SparkSession, source: Source, region: str = "Boston", year: int = 2017
) -> DataFrame:
    """Return the volume for the given region and year."""
    cube = open_cube(spark, source).dice(region_name=region, sale_year=year)
    return _aggregate_volume(cube.by("region_name", "sale_year"))


def dice_region_month(
    spark: SparkSession, source: Source, region: str = "California", month: int = 1
) -> DataFrame:
    """Return the volume per year for the given region and calendar month."""
    cube = open_cube(spark, source).dice(region_name=region, sale_month=month)
    return _aggregate_volume(cube.by("region_name", "sale_month", "sale_year"))


def regions_of_year(spark: SparkSession, source: Source, year: int = 2018) -> DataFrame:
    """Return the volume per region for the given year."""
    cube = open_cube(spark, source).slice("sale_year", year)
    return _aggregate_volume(cube.by("region_name", "sale_year"))


def region_year_slice(
    spark: SparkSession, source: Source, year: int = 2016
) -> DataFrame:
    """Return the volume per region for the report's base year."""
    return regions_of_year(spark, source, year)


def region_months_of_year(
    spark: SparkSession, source: Source, region: str = "Boston", year: int = 2018
) -> DataFrame:
    """Return the volume per month for the given region and year."""
    cube = open_cube(spark, source).dice(region_name=region, sale_year=year)
    return _aggregate_volume(cube.by("region_name", "sale_month", "sale_year"))


def dice_city_year(
    spark: SparkSession, source: Source, city: str = "New York", year: int = 2017
) -> DataFrame:
    """Return the volume for the given city and year."""
    cube = open_cube(spark, source).dice(city_name=city, sale_year=year)
    return _aggregate_volume(cube.by("city_name", "sale_year"))


def dice_city_month(
    spark: SparkSession, source: Source, city: str = "Los Angeles", month: int = 1
) -> DataFrame:
    """Return the volume per year for the given city and calendar month."""
    cube = open_cube(spark, source).dice(city_name=city, sale_month=month)
    return _aggregate_volume(cube.by("city_name", "sale_month", "sale_year"))


def cities_of_year(spark: SparkSession, source: Source, year: int = 2018) -> DataFrame:
    """Return the volume per city for the given year. Unnamed cities are grouped into one row."""
    return _aggregate_volume(
        open_cube(spark, source).slice("sale_year", year).by("city_name", "sale_year")
    )


def city_months_of_year(
    spark: SparkSession, source: Source, city: str = "Chicago", year: int = 2018
) -> DataFrame:
    """Return the volume per month for the given city and year."""
    cube = open_cube(spark, source).dice(city_name=city, sale_year=year)
    return _aggregate_volume(cube.by("city_name", "sale_month", "sale_year"))


def top_regions(
    spark: SparkSession, source: Source, year: int = 2017, k: int = 10
) -> DataFrame:
    """Return the top `k` regions for the given year by descending volume, breaking ties by name."""
    cube = open_cube(spark, source).slice("sale_year", year).by("region_name")
    totals = cube.cells("total_volume").withColumnRenamed("region_name", "region")
    return totals.orderBy(desc_nulls_last("total_volume"), "region").limit(k)


def cumulative_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's cumulative volume, one row per fact, ordered by region and date.

    Facts with the same region and date share a running total, so it is computed per day and then
    repeated. This avoids shuffling or sorting the fact rows.
    """
    daily = cumulative_volume_by_day(spark, source)
    return repeat_rows(daily, "facts", ["region", "date"]).drop("copy_no")


def cumulative_volume_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's cumulative volume, one row per day, with that day's fact count."""
    daily = (
        open_cube(spark, source)
        .by("region_name", "sale_date")
        .cells("total_volume", "facts")
    )
    running_sum = F.sum("total_volume").over(
        Window.partitionBy("region_name").orderBy("sale_date")
    )
    return daily.select(
        col("region_name").alias("region"),
        col("sale_date").alias("date"),
        running_sum.cast(SUM_TYPE).alias("cumulative_volume"),
        "facts",
    )


def price_vs_adjacent_years(
    spark: SparkSession,
    source: Source,
    year: int = 2017,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Compare each region's mean price in `year` with the previous and next years.

    Given a wider year range, an empty adjacent year falls back to the nearest non-empty year in it.
    """
    start = year - 1 if first_year is None else first_year
    end = year + 1 if last_year is None else last_year
    prices = compare_prices(
        open_cube(spark, source).between("sale_year", start, end), "sale_year"
    )
    return prices.where(col("sale_year") == year).withColumnsRenamed(HEADINGS)


def compare_prices(cube: Cube, *period_levels: str) -> DataFrame:
    """Compare each region's mean price per period with its previous and next non-empty periods."""
    window = Window.partitionBy("region_name").orderBy(*period_levels)
    return (
        cube.by("region_name", *period_levels)
        .cells("avg_price")
        .withColumns(
            {
                "previous_price": lag("avg_price").over(window),
                "next_price": lead("avg_price").over(window),
            }
        )
    )


def _aggregate_volume(cube: Cube) -> DataFrame:
    return cube.cells("total_volume").withColumnsRenamed(HEADINGS)
