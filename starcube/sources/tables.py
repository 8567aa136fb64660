"""Read star schema tables by name."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from starcube.model import DIMENSIONS, FACT_SCHEMA, FACT_TABLE, Dimension
from starcube.operators.id_sets import split_by_key_hash
from starcube.operators.joins import fits_broadcast, lookup_many

STAR_SCHEMAS = {FACT_TABLE: FACT_SCHEMA} | {dim.table: dim.schema for dim in DIMENSIONS}


class Star(ABC):
    """Storage-independent interface to a fact table and its dimensions."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the table with the given name."""

    def facts(self) -> DataFrame:
        """Return the fact table."""
        return self.table(FACT_TABLE)

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the table for `dimension`."""
        return self.table(dimension.table)

    def flatten(
        self,
        dimensions: Sequence[Dimension],
        how: str = "left",
        facts: DataFrame | None = None,
    ) -> DataFrame:
        """Join the facts to `dimensions`; "inner" keeps only facts that match every dimension.

        `facts` overrides the fact table, so other joins can run first while rows are still narrow.
        """
        lookups = [
            (self.members(dimension), [dimension.id]) for dimension in dimensions
        ]
        return lookup_many(
            self.facts() if facts is None else facts, lookups, how, row_id="sale_id"
        )

    def flatten_where(
        self, condition: Column, dimensions: Sequence[Dimension]
    ) -> DataFrame:
        """Flatten the facts matching `condition`. Most unused dimension rows are only scanned."""
        facts = self.facts().where(condition)

        def prune_dimension(dimension: Dimension) -> DataFrame:
            dim_df = self.members(dimension)
            return (
                dim_df
                if fits_broadcast(dim_df)
                else split_by_key_hash(dim_df, facts, [dimension.id])[0]
            )

        return lookup_many(
            facts,
            [(prune_dimension(dim), [dim.id]) for dim in dimensions],
            "left",
            "sale_id",
        )


class TableFolder(Star):
    """A star schema stored in a directory, with one `NAME.parquet` per table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `NAME.parquet`, using the declared schema for star tables and inferring it otherwise."""
    reader = (
        spark.read.schema(STAR_SCHEMAS[name]) if name in STAR_SCHEMAS else spark.read
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def open_star(spark: SparkSession, source: str | Star) -> Star:
    """Return `source` if it is already a `Star`; otherwise open it as a `TableFolder`."""
    return source if isinstance(source, Star) else TableFolder(spark, source)
