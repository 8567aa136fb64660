"""Price-volume-mix analysis of year-over-year revenue changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, signum, when

from starcube.functions.numbers import exact_sum
from starcube.model import MEASURES
from starcube.plans.cube import Source, open_cube

REVENUE_TYPE = "decimal(31,4)"

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_TOTAL_COLUMNS = ("revenue", "volume", "previous_revenue", "previous_volume")


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each region's year-over-year revenue change into price, volume and mix effects.

    Valuing current volume at the prior year's mean price gives the volume effect. Valuing each
    type separately adds the mix effect, and the remainder is the price effect. A type with no
    prior-year volume is valued at current prices. The effects are exact to four decimal places
    and sum to the total change.
    """
    levels = ("region_name", "type_name", "sale_year")
    facts = open_cube(spark, source).measured(*MEASURES).by(*levels).facts()
    cells = facts.groupBy(*levels).agg(
        F.sum(col("average_price") * col("total_volume")).alias("revenue"),
        exact_sum("total_volume").alias("volume"),
    )
    # Emit each cell twice: for its own year, and as the prior-year value for the next year.
    exploded = cells.withColumn("age", explode(lit([0, 1])))
    by_type = exploded.withColumn("sale_year", col("sale_year") + col("age")).groupBy(
        *levels
    )
    by_type = by_type.agg(
        *(
            F.max(when(col("age") == year_offset, col(name))).alias(prefix + name)
            for year_offset, prefix in enumerate(("", "previous_"))
            for name in ("revenue", "volume")
        )
    )
    by_region = by_type.groupBy("region_name", "sale_year").agg(
        *(F.sum(name).cast(REVENUE_TYPE).alias(name) for name in _TOTAL_COLUMNS),
        F.sum(coalesce(_revenue_at_previous_price(), "revenue"))
        .cast(REVENUE_TYPE)
        .alias("by_type"),
    )
    prior = col("previous_revenue")
    current = col("revenue")
    repriced_by_type = col("by_type")
    repriced_overall = coalesce(_revenue_at_previous_price(), repriced_by_type)
    amounts = {
        "previous_revenue": prior,
        "revenue": current,
        "revenue_change": current - prior,
        "price_effect": current - repriced_by_type,
        "volume_effect": repriced_overall - prior,
        "mix_effect": repriced_by_type - repriced_overall,
    }
    amount_cols = (
        amount.cast(REVENUE_TYPE).alias(name) for name, amount in amounts.items()
    )
    return by_region.dropna(subset=_TOTAL_COLUMNS).select(
        "region_name", "sale_year", *amount_cols
    )


def _revenue_at_previous_price() -> Column:
    """Compute volume * previous_revenue / previous_volume, rounded half away from zero.

    The result is null if previous_volume is null or zero. Multiplying directly would overflow
    38-digit precision, so this uses scaled integers and handles quotient and remainder separately.
    """
    columns = ("volume", "previous_revenue", "previous_volume")
    volume, revenue, divisor = (
        F.abs(col(name) * scale_factor).cast(_INTEGER_DECIMAL_TYPE)
        for name, scale_factor in zip(columns, (100, 10_000, 100), strict=True)
    )
    revenue_mod = revenue % divisor
    remainder = volume * revenue_mod % divisor
    quotient = volume * ((revenue - revenue_mod) / divisor).cast(_INTEGER_DECIMAL_TYPE)
    quotient += ((volume * revenue_mod - remainder) / divisor).cast(
        _INTEGER_DECIMAL_TYPE
    )
    quotient += (2 * remainder >= divisor).cast("int")
    sign = (signum(columns[0]) * signum(columns[1]) * signum(columns[2])).cast("int")
    amount = (sign * quotient).cast("decimal(31,0)") / 10_000
    return when(divisor != 0, amount.cast(REVENUE_TYPE))
