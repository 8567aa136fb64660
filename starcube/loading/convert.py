"""Convert staged string columns to the star schema's data types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when

from starcube.functions.columns import all_not_null
from starcube.functions.text import parse_int, parse_iso_date, parse_measure, parse_name
from starcube.model import BAGS, BATCH_TYPES, MEASURES, PRODUCT, REGION, TYPE, Dimension
from starcube.operators.frames import require_columns, select_without_pushdown

# Staged fields that are loaded into the star schema. A row is loadable if all of them convert.
_CONVERTERS = {
    "sale_date": parse_iso_date,
    "type_encoded": lambda text: parse_name(text, TYPE.max_length),
    "region_name": lambda text: parse_name(text, REGION.max_length),
    **dict.fromkeys(
        PRODUCT.key + BAGS.key, lambda text: parse_int(text).cast("bigint")
    ),
    **dict.fromkeys(MEASURES, parse_measure),
}
LOADED_FIELDS = tuple(_CONVERTERS)


def converted(field: str) -> Column:
    """Convert a staged field to its target type, returning null for invalid values."""
    return _CONVERTERS[field](col(field)).alias(field)


def to_batch_schema(staged: DataFrame) -> DataFrame:
    """Cast staged rows to the full batch schema. Only `LOADED_FIELDS` are required."""
    require_columns(staged, LOADED_FIELDS)
    existing_columns = set(staged.columns)
    return staged.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in BATCH_TYPES.items()
        )
    )


def convert_fields(staged: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `extra_cols` and the converted fields, listing failed conversions in `bad_columns`."""
    require_columns(staged, LOADED_FIELDS)
    failed_fields = (when(isnull(field), field) for field in sorted(LOADED_FIELDS))
    converted_df = select_without_pushdown(
        staged, *extra_cols, *map(converted, LOADED_FIELDS)
    )
    return converted_df.withColumn("bad_columns", concat_ws(",", *failed_fields))


def get_loadable_rows(staged: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return `extra_cols` and the converted fields of loadable rows, using star schema names."""
    valid_df = (
        convert_fields(staged, *extra_cols)
        .where(all_not_null(LOADED_FIELDS))
        .drop("bad_columns")
    )
    return valid_df.withColumnRenamed("type_encoded", "type_name")


def convert_natural_keys(
    staged: DataFrame, dimension: Dimension, *extra_cols: str
) -> DataFrame:
    """Return a dimension's natural key for every row, with nulls for fields that fail to convert."""
    fields = ("type_encoded",) if dimension == TYPE else dimension.key
    return select_without_pushdown(staged, *extra_cols, *map(converted, fields)).toDF(
        *extra_cols, *dimension.key
    )


def get_candidate_keys(
    staged: DataFrame, dimension: Dimension, *extra_cols: str
) -> DataFrame:
    """Return a dimension's valid natural keys, even from rows whose other fields are invalid."""
    return convert_natural_keys(staged, dimension, *extra_cols).where(
        all_not_null(dimension.key)
    )
