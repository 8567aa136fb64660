"""The star schema warehouse, stored as a catalog database of Parquet tables.

Dimensions are append-only. Each load writes its facts and rejected rows to new partitions, then
commits by adding an entry to the load log. `fact_sales` and `quarantine` are views over the
committed partitions, so a load becomes visible atomically and replacing facts never rewrites or
deletes a file. Concurrent writers are not supported.
"""

import itertools
import re
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starcube.model import (
    BAGS,
    BATCH_SCHEMA,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_SCHEMA,
    FACT_TABLE,
    PRODUCT,
    Dimension,
)
from starcube.operators.frames import create_small_df
from starcube.sources import files, scratch
from starcube.sources.buckets import BucketedTable
from starcube.sources.snapshots import SnapshotTable
from starcube.sources.tables import STAR_SCHEMAS, Star

QUARANTINE = "quarantine"
# Maximum number of log entries rewritten per commit. Older entries are archived permanently.
RECENT_LOADS = 256

_FACT_LOADS = "fact_loads"
_QUARANTINE_LOADS = "quarantine_loads"
_LOAD_PARTITIONED_DDL = {
    _FACT_LOADS: f"""({FACT_SCHEMA}, batch_id bigint, load_no int, sale_year int)
        USING parquet PARTITIONED BY (load_no, sale_year)""",
    _QUARANTINE_LOADS: f"""({BATCH_SCHEMA}, reason string, bad_columns string, load_no int)
        USING parquet PARTITIONED BY (load_no)""",
}
_TABLE_DDL = {
    dim.table: f"({dim.schema}) USING parquet" for dim in DIMENSIONS
} | _LOAD_PARTITIONED_DDL
_BUCKETED_DIMENSIONS = {dim.table: dim for dim in (PRODUCT, BAGS)}
_VIEW_COMMENT = "as of load {}"
_LOG_SCHEMA = """load_no int, follows int, name string, first_live_load int,
    year_reloads map<string,int>, abandoned array<int>, highest_ids map<string,bigint>,
    fingerprint string, year_rewrites map<string,int>, last_replay int"""


@dataclass(frozen=True)
class LoadLogEntry:
    """A load log entry, describing a load and the warehouse state after its commit.

    follows: number of the preceding committed load.
    first_live_load: facts from loads before this number have been superseded.
    year_reloads: per-year equivalent of `first_live_load`.
    abandoned: numbers of the loads that wrote data but never committed.
    highest_ids: high-water mark per ID column, which new IDs must exceed.
    fingerprint: content fingerprint of a named load's rows.
    year_rewrites: per year, the last load that rewrote all its facts in order to update some.
    last_replay: the last load that reprocessed unresolved rows quarantined by earlier loads.
    """

    load_no: int = 0
    follows: int = 0
    name: str | None = None
    first_live_load: int = 1
    year_reloads: dict[str, int] = field(default_factory=dict)
    abandoned: list[int] = field(default_factory=list)
    highest_ids: dict[str, int] = field(default_factory=dict)
    fingerprint: str | None = None
    year_rewrites: dict[str, int] = field(default_factory=dict)
    last_replay: int = 0

    def with_ids(self, highest_ids: dict[str, int]) -> Self:
        """Return a copy with updated ID high-water marks."""
        return replace(self, highest_ids=self.highest_ids | highest_ids)

    def replacing(self, year: int | None = None) -> Self:
        """Return a copy that supersedes the existing facts for `year`, or for all years if None."""
        if year is None:
            return replace(self, first_live_load=self.load_no, year_reloads={})
        return replace(self, year_reloads=self.year_reloads | {str(year): self.load_no})

    def rewriting(self, years: Iterable[int]) -> Self:
        """Return a copy recording that this load also contains the existing facts for `years`."""
        rewrites = {str(year): self.load_no for year in years}
        return replace(self, year_rewrites=self.year_rewrites | rewrites)

    def committed_rows(self) -> str:
        """Return a SQL predicate for the partitions of this and all earlier committed loads."""
        abandoned_filters = (f"load_no <> {load_no}" for load_no in self.abandoned)
        return " AND ".join([f"load_no <= {self.load_no}", *abandoned_filters])

    def current_rows(self) -> str:
        """Return a SQL predicate for committed rows that have not been superseded by a reload."""
        conditions = [self.committed_rows(), f"load_no >= {self.first_live_load}"]
        return " AND ".join([*conditions, *_superseded_load_filters(self.year_reloads)])

    def live_facts(self) -> str:
        """Return a SQL predicate for the latest version of each current fact."""
        return " AND ".join(
            [self.current_rows(), *_superseded_load_filters(self.year_rewrites)]
        )

    def live_quarantine(self) -> str:
        """Return a SQL predicate for committed quarantine rows that have not been replayed."""
        replayed_filter = f"reason = 'unresolved' AND load_no < {self.last_replay}"
        return f"{self.committed_rows()} AND NOT ({replayed_filter})"


def _superseded_load_filters(loads_by_year: dict[str, int]) -> list[str]:
    return [
        f"NOT (sale_year <=> {int(year)} AND load_no < {load_no})"
        for year, load_no in loads_by_year.items()
    ]


class Warehouse(Star):
    """A star schema in the catalog `database`, with its tables stored under `location`.

    Opening a warehouse creates any missing catalog objects without modifying stored data. With a
    metastore, `location` is required only the first time.

    The two dimensions that grow with the fact table are bucketed by natural key, so a load shuffles
    only the incoming rows. `num_buckets` applies only while those dimensions are empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        num_buckets: int | None = None,
    ):
        if not re.fullmatch(r"[A-Za-z]\w*", database, re.ASCII):
            raise ValueError(f"{database!r} is not a valid database name")
        super().__init__(spark)
        self.database = database
        self._buckets = num_buckets
        self.location = self._create_database(location)
        self.codes_folder = f"{self.location}/type_codes"
        self._log = SnapshotTable(spark, f"{self.location}/load_log", _LOG_SCHEMA)
        self._earlier_loads = f"{self._log.folder}/earlier"
        self._create_tables()
        self.catch_up()

    @classmethod
    def existing(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Self:
        """Open an existing warehouse, raising `FileNotFoundError` instead of creating a new one."""
        if location is None:
            exists = spark.catalog.databaseExists(database)
        else:
            exists = files.exists(spark, f"{location}/{_FACT_LOADS}")
        if not exists:
            raise FileNotFoundError(f"there is no warehouse in {location or database}")
        return cls(spark, database, location)

    @classmethod
    def for_trial(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch storage. Its data is deleted on application exit."""
        return cls(
            spark,
            f"starcube_trial_{uuid.uuid4().hex}",
            scratch.create_scratch_folder(spark, "star"),
        )

    def table(self, name: str) -> DataFrame:
        # New IDs must not be based on stale file listings or sizes cached by the catalog.
        if name in _BUCKETED_DIMENSIONS:
            return self._bucketed(_BUCKETED_DIMENSIONS[name]).read()
        if name in STAR_SCHEMAS and name != FACT_TABLE:
            return self.spark.read.schema(STAR_SCHEMAS[name]).parquet(self._path(name))
        return self.spark.table(f"{self.database}.{name}")

    def catch_up(self) -> LoadLogEntry:
        """Sync the catalog with the latest committed load and return that load.

        The catalog is stale if a run stopped right after committing or used a different catalog.
        """
        last_load = self.last_load()
        if not self._is_published(last_load):
            if last_load.load_no:
                for table in _LOAD_PARTITIONED_DDL:
                    self.spark.catalog.recoverPartitions(f"{self.database}.{table}")
                for dimension in DIMENSIONS:
                    self.spark.catalog.refreshTable(
                        f"{self.database}.{dimension.table}"
                    )
            self._publish(last_load)
        return last_load

    def load_log(self) -> DataFrame:
        """Return the load log, with one row per committed load."""
        return self._all_entries().dropDuplicates(["load_no"])

    def last_load(self) -> LoadLogEntry:
        """Return the latest committed load, or an entry with `load_no` 0 if there is none."""
        return self._latest_load() or LoadLogEntry()

    def find_load(self, name: str) -> LoadLogEntry | None:
        """Return the committed load with the given name, or None."""
        return self._latest_load(name)

    def next_load(self, name: str | None = None) -> LoadLogEntry:
        """Return an entry for the next append, with a load number no previous attempt has used.

        Tasks from an interrupted run may still be writing, so its partitions are never reused.
        """
        last_load = self.last_load()

        def is_used(load_no: int) -> bool:
            return any(
                files.exists(self.spark, self._path(table, load_no))
                for table in _LOAD_PARTITIONED_DDL
            )

        uncommitted_loads = list(
            itertools.takewhile(is_used, itertools.count(last_load.load_no + 1))
        )
        return replace(
            last_load,
            load_no=last_load.load_no + len(uncommitted_loads) + 1,
            follows=last_load.load_no,
            name=name,
            abandoned=last_load.abandoned + uncommitted_loads,
        )

    def append_members(self, dimension: Dimension, members_df: DataFrame) -> None:
        """Append rows to a dimension, matching columns by name."""
        column_types = {dimension.id: "bigint"} | dict.fromkeys(
            dimension.key, dimension.key_type
        )
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items()
        )
        typed_df = members_df.selectExpr(*cast_exprs)
        if dimension.table in _BUCKETED_DIMENSIONS:
            self._bucketed(dimension).append(typed_df)
        else:
            typed_df.write.options(**files.unique_attempt_options()).parquet(
                self._path(dimension.table), "append"
            )
        self.spark.catalog.refreshTable(f"{self.database}.{dimension.table}")

    def write_facts(self, load: LoadLogEntry, facts_df: DataFrame) -> None:
        """Write the facts of an uncommitted load, partitioned by `sale_year`."""
        folder = self._path(_FACT_LOADS, load.load_no)
        output_df = facts_df.select(*FACT_COLUMNS, "batch_id", "sale_year")
        output_df.write.parquet(folder, partitionBy="sale_year")

        partition_values = (
            name.partition("=")[2] for name in files.list_names(self.spark, folder)
        )
        years = (
            value.replace("__HIVE_DEFAULT_PARTITION__", "NULL")
            for value in partition_values
            if value
        )
        partition_specs = [
            f"load_no = {load.load_no}, sale_year = {year}" for year in years
        ]
        self._add_partitions(_FACT_LOADS, partition_specs)

    def write_quarantine(self, load: LoadLogEntry, rejected_df: DataFrame) -> None:
        """Write the rejected rows of an uncommitted load."""
        rejected_df.write.parquet(self._path(_QUARANTINE_LOADS, load.load_no))
        self._add_partitions(_QUARANTINE_LOADS, [f"load_no = {load.load_no}"])

    def commit(self, load: LoadLogEntry) -> LoadLogEntry:
        """Commit a written load and make it visible. Writing the log entry is the commit point."""
        if load.follows != self.catch_up().load_no:
            raise RuntimeError(
                f"load {load.load_no} is not the next load of {self.database}"
            )
        entry_df = create_small_df(self.spark, [asdict(load)], _LOG_SCHEMA)
        recent_df = self._log.read()
        if load.load_no // RECENT_LOADS > load.follows // RECENT_LOADS:
            files.append_idempotent(
                recent_df, self._earlier_loads, f"through-{load.follows}"
            )
            recent_df = recent_df.limit(0)
        self._log.write(recent_df.unionByName(entry_df).coalesce(1))
        self._publish(load)
        return load

    def _all_entries(self) -> DataFrame:
        """Return recent and archived log entries. An interrupted commit may leave duplicates."""
        if not files.exists(self.spark, self._earlier_loads):
            return self._log.read()
        archived_df = self.spark.read.schema(_LOG_SCHEMA).parquet(self._earlier_loads)
        return self._log.read().unionByName(archived_df)

    def _latest_load(self, name: str | None = None) -> LoadLogEntry | None:
        if not self._log.version():
            return None
        log_df = (
            self._log.read()
            if name is None
            else self._all_entries().where(col("name") == name)
        )
        row = log_df.orderBy(desc("load_no")).first()
        return row and LoadLogEntry(
            **{k: v for k, v in row.asDict().items() if v is not None}
        )

    def _bucketed(self, dimension: Dimension) -> BucketedTable:
        folder = self._path(dimension.table)
        return BucketedTable(
            self.spark, folder, dimension.schema, dimension.key, self._buckets
        )

    def _path(self, table: str, load_no: int | None = None) -> str:
        return f"{self.location}/{table}" + (f"/load_no={load_no}" if load_no else "")

    def _create_database(self, location: str | None) -> str:
        create_sql = f"CREATE DATABASE IF NOT EXISTS {self.database}"
        if location is None:
            self.spark.sql(create_sql)
        else:
            location = files.qualified(self.spark, location)
            self.spark.sql(f"{create_sql} LOCATION :location", {"location": location})
        uri = self.spark.catalog.getDatabase(self.database).locationUri
        actual_location = files.qualified(self.spark, unquote(uri))
        if location not in (None, actual_location):
            raise ValueError(
                f"the database {self.database} lies in {actual_location}, not in {location}"
            )
        return actual_location

    def _create_tables(self) -> None:
        for table, ddl in _TABLE_DDL.items():
            files.make_folder(self.spark, self._path(table))
            create_sql = f"CREATE TABLE IF NOT EXISTS {self.database}.{table} {ddl}"
            self.spark.sql(f"{create_sql} LOCATION :path", {"path": self._path(table)})

    def _add_partitions(self, table: str, partition_specs: list[str]) -> None:
        qualified_name = f"{self.database}.{table}"
        if partition_specs:
            clauses = " ".join(f"PARTITION ({spec})" for spec in partition_specs)
            self.spark.sql(f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(qualified_name)

    def _is_published(self, load: LoadLogEntry) -> bool:
        catalog = self.spark.catalog
        view = f"{self.database}.{FACT_TABLE}"
        expected_comment = _VIEW_COMMENT.format(load.load_no)
        return (
            catalog.tableExists(view)
            and catalog.getTable(view).description == expected_comment
        )

    def _publish(self, load: LoadLogEntry) -> None:
        views = {
            QUARANTINE: f"{_QUARANTINE_LOADS} WHERE {load.live_quarantine()}",
            FACT_TABLE: f"{_FACT_LOADS} WHERE {load.live_facts()}",
        }
        for view, source_sql in views.items():
            self.spark.sql(f"""CREATE OR REPLACE VIEW {self.database}.{view}
                    COMMENT '{_VIEW_COMMENT.format(load.load_no)}'
                    AS SELECT * FROM {self.database}.{source_sql}""")
