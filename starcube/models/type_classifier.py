"""An organic vs. conventional classifier for imputing missing types and flagging suspect labels.

Organic sales have higher prices and lower volumes relative to their region and season. The model
is a linear discriminant over those features. It trains in two passes over the facts, whereas a
logistic regression of the same accuracy would need dozens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, log1p, when

from starcube.model import CONVENTIONAL, MEASURES, ORGANIC, REGION, TYPE
from starcube.models.features import (
    CALENDAR_FEATURES,
    PRIOR_FACTS,
    fact_weighted_mean,
    with_calendar_features,
)
from starcube.operators.joins import lookup, materialize_if_large
from starcube.operators.regression import fit_linear
from starcube.plans.cube import Source, open_cube
from starcube.sources.scratch import materialize

LOG_FEATURES = ("log_price", "log_volume")
REGIONAL_FEATURES = tuple(f"regional_{name}" for name in LOG_FEATURES)


def type_classifier(
    spark: SparkSession, source: Source, first_year: int = 2019
) -> DataFrame:
    """Predict the type of facts from `first_year` on, and of earlier unlabeled facts.

    Only facts with both measures and a known date are used. The model is trained on labeled facts
    before `first_year`. The returned `type_name` is the actual label and is not used as a feature.
    """
    cube = open_cube(spark, source).measured(*MEASURES).by("sale_year", "sale_month")
    labels_df = cube.star.members(TYPE).where(
        col("type_name").isin(CONVENTIONAL, ORGANIC)
    )
    log_cols = {
        name: log1p(F.abs(measure))
        for name, measure in zip(LOG_FEATURES, MEASURES, strict=True)
    }
    facts_df = with_calendar_features(
        lookup(cube.facts(), labels_df, [TYPE.id], "left", "sale_id"), first_year
    )
    facts_df = facts_df.withColumns(
        log_cols | {"organic": (col("type_name") == ORGANIC).cast("double")}
    )

    is_training = (col("sale_year") < first_year) & isnotnull("type_name")
    offsets_df = _regional_offsets(facts_df.where(is_training))
    facts_df = lookup(facts_df, offsets_df, [REGION.id], "left", "sale_id")
    facts_df = facts_df.fillna(0.0, list(REGIONAL_FEATURES))
    model = fit_linear(
        facts_df.where(is_training),
        (*LOG_FEATURES, *REGIONAL_FEATURES, *CALENDAR_FEATURES),
        "organic",
    )

    prediction = when(model.predict() > 0.5, ORGANIC).otherwise(CONVENTIONAL)
    scoring_df = facts_df.where(~is_training)
    return scoring_df.select("sale_id", "type_name", prediction.alias("predicted_type"))


def _regional_offsets(training_df: DataFrame) -> DataFrame:
    """Compute each region's smoothed log price and log volume offsets from the per-type means."""
    cells = training_df.groupBy(REGION.id, "type_name")
    cells = materialize(
        cells.agg(
            count("*").alias("facts"), *(avg(name).alias(name) for name in LOG_FEATURES)
        )
    )
    type_means_df = cells.groupBy("type_name").agg(
        *(fact_weighted_mean(col(name)).alias(f"usual_{name}") for name in LOG_FEATURES)
    )
    offset_aggs = (
        fact_weighted_mean(col(name) - col(f"usual_{name}"), PRIOR_FACTS).alias(
            regional_name
        )
        for name, regional_name in zip(LOG_FEATURES, REGIONAL_FEATURES, strict=True)
    )
    offsets_df = (
        lookup(cells, type_means_df, ["type_name"]).groupBy(REGION.id).agg(*offset_aggs)
    )
    return materialize_if_large(offsets_df)
