"""Label encoding for string columns. The mapping is a DataFrame, so it scales to any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from starcube.operators.joins import lookup
from starcube.operators.numbering import number_rows

CODES_SCHEMA = "label string, code int"


def assign_codes(labels_df: DataFrame, start: int = 0) -> DataFrame:
    """Assign each distinct `label` a sequential `code` from `start`, in code point order."""
    numbered_df = number_rows(labels_df, "code", order=["label"], after=start - 1).rows
    return numbered_df.withColumn("code", col("code").cast("int"))


def fit_codes(
    df: DataFrame, column: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build a label-to-code mapping that covers every non-null value of `column`.

    Labels in `existing_df` keep their codes, and new labels get the next codes in code point order.
    """
    labels_df = df.select(col(column).alias("label")).dropna().distinct()
    if existing_df is None:
        return assign_codes(labels_df)
    next_code = existing_df.agg(zeroifnull(F.max("code") + 1)).first()[0]
    return existing_df.unionByName(
        assign_codes(labels_df.join(existing_df, "label", "left_anti"), next_code)
    )


def encode(
    df: DataFrame, input_col: str, codes_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the code for `input_col`, or null for a label not in `codes_df`."""
    mapping_df = codes_df.withColumnsRenamed({"label": input_col, "code": output_col})
    return lookup(df, mapping_df, [input_col], "left")
