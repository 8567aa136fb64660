"""Features shared by the price forecast and the type classifier."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, sin

CALENDAR_FEATURES = ("trend", "season_sin", "season_cos")
# Pseudo-count for smoothing: each region is treated as having this many extra, average facts.
PRIOR_FACTS = 1


def with_calendar_features(df: DataFrame, origin_year: int) -> DataFrame:
    """Add a trend (years since the start of `origin_year`) and annual sine and cosine terms."""
    year_fraction = (col("sale_month") - 0.5) / 12
    angle = year_fraction * (2 * math.pi)
    features = (col("sale_year") - origin_year + year_fraction, sin(angle), cos(angle))
    return df.withColumns(dict(zip(CALENDAR_FEATURES, features, strict=True)))


def fact_weighted_mean(value: Column, prior_count: int = 0) -> Column:
    """Return the mean of `value` weighted by `facts`, shrunk toward 0 by `prior_count` facts."""
    return F.sum(value * col("facts")) / (F.sum("facts") + prior_count)
