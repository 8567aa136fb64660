"""Volume breakdowns by product code (loose sales) and bag size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest

from starcube.functions.columns import sum_columns, any_of, first_match
from starcube.functions.numbers import exact_sum, ratio
from starcube.model import BAGS, PRODUCT
from starcube.plans.cube import Source, open_cube


def product_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume per product code and the top code (lowest on ties), by region and year."""
    levels = ("region_name", "sale_year")
    volumes = {name.removeprefix("plu_code_"): F.sum(name) for name in PRODUCT.key}
    max_volume = greatest(*volumes.values())
    leading_code = first_match(
        (volume == max_volume, code) for code, volume in volumes.items()
    )
    facts_df = open_cube(spark, source).by(*levels, *PRODUCT.key).facts()
    return facts_df.groupBy(*levels).agg(
        *(volume.alias(f"volume_{code}") for code, volume in volumes.items()),
        leading_code.alias("leading_code"),
    )


def bag_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume per bag size, bagged share and count of bagless facts, by type and quarter."""
    levels = ("type_name", "sale_year", "sale_quarter")
    volume = exact_sum("total_volume")
    facts_df = (
        open_cube(spark, source).measured("total_volume").by(*levels, *BAGS.key).facts()
    )
    return facts_df.groupBy(*levels).agg(
        *(F.sum(size).alias(size) for size in BAGS.key),
        volume.alias("total_volume"),
        ratio(F.sum(sum_columns(BAGS.key)), volume).alias("bagged_share"),
        count_if(~any_of(col(size) != 0 for size in BAGS.key)).alias("bagless_facts"),
    )
