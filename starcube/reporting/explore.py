"""Cube exploration: ad hoc queries, roll-ups and the highest-volume cells."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from starcube.functions.text import fold_name, folded_literal
from starcube.model import SUM_TYPE
from starcube.operators.frames import union_all
from starcube.operators.windows import top_per_group
from starcube.plans.cube import ADDITIVE_MEASURES, CUBE_MEASURES, Source, open_cube
from starcube.sources.scratch import materialize


@dataclass(frozen=True)
class CubeRequest:
    """A cube query: grouping levels, measures, and filters on values and inclusive ranges.

    With `fold_places`, region and city names are matched ignoring case and accents.
    """

    levels: Sequence[str] = ()
    measures: Sequence[str] = ("total_volume",)
    slices: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    ranges: Mapping[str, tuple[Any, Any]] = field(default_factory=dict)
    fold_places: bool = False


DEFAULT_REQUEST = CubeRequest(
    levels=("type_name", "sale_year", "sale_quarter"),
    measures=("total_volume", "avg_price"),
    slices={"region_name": ("Boston", "California")},
    ranges={"sale_date": (date(2016, 11, 15), date(2018, 2, 15))},
)

PLACE_LEVELS = {"region": "region_name", "city": "city_name"}

DRILL_STEPS = {
    "year": "sale_year",
    "quarter": "sale_quarter",
    "month": "sale_month",
    "region": "region_name",
    "type": "type_name",
    "date": "sale_date",
}


def cube_request(
    spark: SparkSession, source: Source, request: CubeRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Return the requested cells. An unknown level or measure raises before the query runs."""
    cube = open_cube(spark, source).by(*request.levels)
    for level, values in request.slices.items():
        is_folded = request.fold_places and level in PLACE_LEVELS.values()
        cube = (
            cube.slice_folded(level, *values)
            if is_folded
            else cube.slice(level, *values)
        )
    for level, (low, high) in request.ranges.items():
        cube = cube.between(level, low, high)
    return cube.cells(*request.measures)


def place_lookup_folded(
    spark: SparkSession,
    source: Source,
    regions: Sequence[str] = ("boston", "california", "VELMORITH"),
    cities: Sequence[str] = ("NEW YORK", "los angeles", "chicago"),
) -> DataFrame:
    """Return the monthly volume of regions and cities, matched by name ignoring case and accents.

    All members that match a name are aggregated together under the requested spelling.
    """
    month_levels = ("sale_year", "sale_month")
    measures = ("facts", "total_volume")

    def aggregate_monthly(place_type: str, names: Sequence[str]) -> DataFrame:
        level = PLACE_LEVELS[place_type]
        cube = (
            open_cube(spark, source)
            .slice_folded(level, *names)
            .by(level, *month_levels)
        )
        cells_df = cube.cells(*measures).withColumn("folded", fold_name(col(level)))
        matches = (
            when(col("folded") == folded_literal(n), n) for n in dict.fromkeys(names)
        )
        requested_name = explode(array_compact(array(*matches).cast("array<string>")))
        return (
            cells_df.withColumn("asked_name", requested_name)
            .groupBy(lit(place_type).alias("level_name"), "asked_name", *month_levels)
            .agg(*(CUBE_MEASURES[name].from_cells().alias(name) for name in measures))
        )

    return union_all(
        [aggregate_monthly("region", regions), aggregate_monthly("city", cities)]
    )


def volume_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return every roll-up of region, type and the date hierarchy; rolled-up levels are null.

    The sixteen grouping sets are computed from the finest grain, so each fact is aggregated once.
    """
    date_levels = ["sale_year", "sale_quarter", "sale_month"]
    levels = ["region_name", "type_name", *date_levels]
    grouping_sets = [
        [*region_levels, *type_levels, *date_levels[:depth]]
        for region_levels in ([], ["region_name"])
        for type_levels in ([], ["type_name"])
        for depth in range(len(date_levels) + 1)
    ]
    base_df = open_cube(spark, source).by(*levels).cells(*ADDITIVE_MEASURES)
    measures = ("facts", "total_volume", "avg_price")
    return base_df.groupingSets(grouping_sets, *levels).agg(
        *(CUBE_MEASURES[name].from_cells().alias(name) for name in measures)
    )


def drill_path(
    spark: SparkSession, source: Source, steps: Mapping[str, str] = DRILL_STEPS
) -> DataFrame:
    """Drill down into the highest-volume member at each level; ties go to the lowest member.

    The path is built bottom-up in one pass: each parent cell sums its children's volumes and
    extends the path of its largest child.
    """
    levels = list(steps.values())
    cells_df = (
        open_cube(spark, source)
        .measured("total_volume")
        .by(*levels)
        .cells("total_volume")
    )
    cells_df = cells_df.withColumn("path", array())

    for depth, (name, level) in reversed(list(enumerate(steps.items()))):
        child = struct(level, "total_volume", "path")
        step = struct(
            lit(depth + 1).alias("step_no"),
            lit(name).alias("level_name"),
            col(f"best.{level}").cast("string").alias("member_name"),
            col("best.total_volume").alias("total_volume"),
            "candidates",
        )
        cells_df = (
            cells_df.groupBy(*levels[:depth])
            .agg(
                min_by(child, struct(-col("total_volume"), level)).alias("best"),
                F.sum("total_volume").cast(SUM_TYPE).alias("total_volume"),
                count("*").alias("candidates"),
            )
            .withColumn("path", concat(array(step), "best.path"))
        )
    return cells_df.select(inline("path"))


def iceberg_cells(spark: SparkSession, source: Source, times: int = 10) -> DataFrame:
    """Return the (region, city, day) cells with at least `times` times the mean cell volume."""
    cube = open_cube(spark, source).measured("total_volume")
    cells_df = cube.by("region_name", "city_name", "sale_date").cells(
        "facts", "total_volume"
    )
    cells_df = materialize(cells_df)
    totals = struct(count("*").alias("cells"), F.sum("total_volume").alias("volume"))
    overall = cells_df.agg(totals).scalar()
    # Cross-multiply instead of dividing to keep the comparison exact.
    return cells_df.where(
        col("total_volume") * overall["cells"] >= overall["volume"] * times
    )


def top_cities_per_region(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top `k` non-null cities by volume per region and year, breaking ties by name."""
    group_cols = ("region_name", "sale_year")
    cube = (
        open_cube(spark, source).measured("total_volume").by(*group_cols, "city_name")
    )
    cities_df = cube.cells("total_volume").where(isnotnull("city_name"))
    top_df = top_per_group(
        cities_df, group_cols, [desc("total_volume"), "city_name"], k
    )
    return top_df.select(*group_cols, "place_no", "city_name", "total_volume")


def quarter_crosstab(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot volume into one row per region and year, with quarterly columns and a yearly total."""
    group_cols = ("region_name", "sale_year")
    cells_df = (
        open_cube(spark, source).by(*group_cols, "sale_quarter").cells("total_volume")
    )
    volume = col("total_volume")
    pivot_cols = {
        f"q{q}_volume": when(col("sale_quarter") == q, volume) for q in (1, 2, 3, 4)
    }
    pivot_cols["year_volume"] = volume
    return cells_df.groupBy(*group_cols).agg(
        *(F.sum(value).cast(SUM_TYPE).alias(name) for name, value in pivot_cols.items())
    )
