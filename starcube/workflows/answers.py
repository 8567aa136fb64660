"""Load staged rows, then run the standard post-load queries."""

from pyspark.sql import DataFrame, SparkSession

from starcube.loading.job import load
from starcube.loading.trial import trial_copy
from starcube.model import CITY, DATE, DIMENSIONS, MEAN_TYPE, REGION, SUM_TYPE
from starcube.operators.frames import union_all
from starcube.plans.concurrency import run_concurrently
from starcube.plans.cube import Source, open_cube
from starcube.reporting import standard
from starcube.sources.tables import read_table

REGION_QUERIES = (
    standard.volume_by_quarter,
    standard.volume_by_year,
    standard.quarters_of_year,
    standard.volume_by_year_range,
    standard.region_year_slice,
    standard.top_regions,
    standard.cumulative_volume,
    standard.price_vs_adjacent_years,
)
CITY_QUERIES = (
    standard.dice_city_year,
    standard.dice_city_month,
    standard.cities_of_year,
    standard.city_months_of_year,
)

# Maps each column of the combined result to its type and candidate source columns.
_COLUMNS = {
    "place": ("string", "Region", "City", "region"),
    "sale_year": ("int", "Year"),
    "sale_quarter": ("int", "Quarter"),
    "sale_month": ("int", "Month"),
    "sale_date": ("date", "date"),
    "volume": (SUM_TYPE, "TotalVolume", "total_volume", "cumulative_volume"),
    "avg_price": (MEAN_TYPE, "AvgPrice"),
    "prev_price": (MEAN_TYPE, "AvgPricePrevYear"),
    "next_price": (MEAN_TYPE, "AvgPriceNextYear"),
}


def standing_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Union the results of the twelve standard queries, filling missing columns with null."""
    cube = open_cube(spark, source)
    region_cube, city_cube = run_concurrently(
        spark,
        lambda: cube.summarised(DATE, REGION),
        lambda: cube.summarised(DATE, CITY),
    )
    cube_by_query = dict.fromkeys(REGION_QUERIES, region_cube) | dict.fromkeys(
        CITY_QUERIES, city_cube
    )
    return union_all(
        _align_result_schema(query.__name__, query(spark, summary))
        for query, summary in cube_by_query.items()
    )


def load_and_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load `staged_sales`, including cities, into a copy of the star and run the standard queries.

    The load is committed before the first query runs, so a failing query cannot roll it back.
    """
    warehouse = trial_copy(spark, folder, DIMENSIONS)
    load(read_table(spark, folder, "staged_sales"), warehouse)
    return standing_answers(spark, warehouse)


def _align_result_schema(query_name: str, result_df: DataFrame) -> DataFrame:
    result_columns = set(result_df.columns)
    select_exprs = (
        f"CAST({next((c for c in source_columns if c in result_columns), 'NULL')} AS {data_type}) AS {name}"
        for name, (data_type, *source_columns) in _COLUMNS.items()
    )
    return result_df.selectExpr(f"'{query_name}' AS query_name", *select_exprs)
