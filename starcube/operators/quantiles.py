"""Exact quantiles of a measure, computed from its histogram."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starcube.operators.windows import running_total

# A measure's range splits into 200,000 blocks of width 1,000.00, each with at most 100,000 values.
_BLOCK_WIDTH = 1000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group, with a quantile column for each entry in `probabilities`.

    Uses the nearest-rank method: among a group's n non-null values in ascending order, quantile q
    is the value at 1-based rank ceil(q * n). Only counts per distinct value are shuffled.
    """
    histogram_df = df.dropna(subset=[measure]).groupBy(*group_cols, measure).count()
    cumulative_df = running_total(
        histogram_df, group_cols, measure, col("count"), _BLOCK_WIDTH
    )

    def quantile(probability: Fraction) -> Column:
        scaled_rank = col("running_total") * probability.denominator
        return F.min(
            when(
                scaled_rank >= col("group_total") * probability.numerator, col(measure)
            )
        )

    return cumulative_df.groupBy(*group_cols).agg(
        *(quantile(q).alias(name) for name, q in probabilities.items())
    )
