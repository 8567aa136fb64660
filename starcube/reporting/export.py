"""Export the star schema as denormalized files for downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcube.functions.columns import sum_columns
from starcube.model import BAGS, DIMENSIONS, MEASURES, REQUIRED_KEYS
from starcube.sources import files, scratch
from starcube.sources.staged import read_staged_csv, write_staged_csv
from starcube.sources.tables import Star, open_star


def star_export(
    spark: SparkSession, source: str | Star, export_folder: str | None = None
) -> DataFrame:
    """Write the denormalized facts as Parquet partitioned by year, and read them back.

    Unmatched members yield nulls, and undated facts get their own partition. Reruns overwrite.
    """
    folder = export_folder or scratch.create_scratch_folder(spark, "export")
    year = F.year("sale_date").alias("sale_year")
    flat_df = open_star(spark, source).flatten(DIMENSIONS)
    export_df = flat_df.select("sale_id", *REQUIRED_KEYS, *MEASURES, "city_name", year)
    files.write_output(export_df, folder, partitionBy="sale_year")
    return spark.read.schema(export_df.schema).parquet(folder)


def unload_facts(
    spark: SparkSession, source: str | Star, staged_folder: str | None = None
) -> DataFrame:
    """Write the facts as staged CSV that another warehouse can load, and read the text back.

    Cities are written to the extra field `city_name`. Unmatched members and null measures become
    empty fields. Reruns overwrite the files.
    """
    folder = staged_folder or scratch.create_scratch_folder(spark, "staged")
    derived_cols = {
        "total_bags": sum_columns(BAGS.key),
        "sale_year": F.year("sale_date"),
        "type_encoded": col("type_name"),
    }
    flat_df = open_star(spark, source).flatten(DIMENSIONS)
    write_staged_csv(
        flat_df.withColumns(derived_cols), folder, {"city_name": col("city_name")}
    )
    return read_staged_csv(spark, folder)
