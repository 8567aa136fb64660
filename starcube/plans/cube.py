"""The sales cube: slice, dice, drill down and roll up over a star schema.

    Cube(star).dice(region_name="Boston", sale_year=2018).by("sale_month").cells("total_volume")

A cube joins only the dimensions referenced by its levels and filters, and includes only facts that
have a matching member in those dimensions. Dimension filters are applied before the join.
"""

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year, zeroifnull

from starcube.functions.columns import all_not_null
from starcube.functions.numbers import exact_sum, mean_from_total
from starcube.functions.text import fold_name, folded_literal
from starcube.model import BAGS, CITY, DATE, PRODUCT, REGION, SUM_TYPE, TYPE, Dimension
from starcube.operators.joins import lookup_many
from starcube.sources.scratch import materialize
from starcube.sources.tables import Star, open_star


class Level(NamedTuple):
    """A column to group or filter by, defined as a SQL expression over its dimension."""

    dimension: Dimension
    expression: str


LEVELS = {
    "sale_year": Level(DATE, "year(sale_date) AS sale_year"),
    "sale_quarter": Level(DATE, "quarter(sale_date) AS sale_quarter"),
    "sale_month": Level(DATE, "month(sale_date) AS sale_month"),
    **{
        name: Level(dimension, name)
        for dimension in (DATE, REGION, CITY, TYPE, PRODUCT, BAGS)
        for name in dimension.key
    },
}


class Measure(NamedTuple):
    """Aggregates that compute a measure from facts or from the additive measures of finer cells."""

    from_facts: Callable[[], Column]
    from_cells: Callable[[], Column]


CUBE_MEASURES = {
    "facts": Measure(lambda: count("*"), lambda: zeroifnull(F.sum("facts"))),
    "priced_facts": Measure(
        lambda: count("average_price"), lambda: zeroifnull(F.sum("priced_facts"))
    ),
    "price_sum": Measure(
        lambda: exact_sum("average_price"), lambda: F.sum("price_sum").cast(SUM_TYPE)
    ),
    "total_volume": Measure(
        lambda: exact_sum("total_volume"), lambda: F.sum("total_volume").cast(SUM_TYPE)
    ),
    "avg_price": Measure(
        lambda: mean_from_total(exact_sum("average_price"), count("average_price")),
        lambda: mean_from_total(F.sum("price_sum"), F.sum("priced_facts")),
    ),
}
ADDITIVE_MEASURES = ("facts", "priced_facts", "price_sum", "total_volume")


@dataclass(frozen=True, eq=False)
class Cube:
    """An immutable view of a star schema. Methods other than `facts` and `cells` return a cube."""

    star: Star
    levels: tuple[str, ...] = ()
    level_filters: tuple[tuple[str, Column], ...] = ()
    year_filters: tuple[Column, ...] = ()
    fact_filters: tuple[Column, ...] = ()
    summary: DataFrame | None = None

    def by(self, *levels: str) -> Self:
        """Group by the given levels."""
        for level in levels:
            _get_by_name(LEVELS, level, "level")
        return replace(self, levels=tuple(dict.fromkeys(levels)))

    def drill_down(self, level: str) -> Self:
        """Add `level` to the grouping."""
        return self.by(*self.levels, level)

    def roll_up(self, level: str) -> Self:
        """Remove `level` from the grouping. This adds no subtotal rows."""
        if level not in self.levels:
            raise ValueError(f"the cube is not grouped by {level!r}")
        # A no-op filter keeps the dimension joined, so facts with no matching member stay excluded.
        cube = replace(self, level_filters=(*self.level_filters, (level, lit(True))))
        return cube.by(*(name for name in self.levels if name != level))

    def slice(self, level: str, *values: Any) -> Self:
        """Filter to facts whose `level` is in `values`."""
        years = [_year_of(level, value) for value in values]
        return self._filter(
            level, col(level).isin(*values), col("sale_year").isin(*years)
        )

    def slice_folded(self, level: str, *names: str) -> Self:
        """Filter to facts whose `level` is in `names`, ignoring case and accents."""
        self._require_text(level)
        condition = fold_name(col(level)).isin(*map(folded_literal, names))
        return self._filter(level, condition, lit(True))

    def dice(self, **values: Any) -> Self:
        """Slice several levels at once, each to one value."""
        cube = self
        for level, value in values.items():
            cube = cube.slice(level, value)
        return cube

    def between(self, level: str, low: Any, high: Any) -> Self:
        """Filter to facts whose `level` is in the inclusive range; None means unbounded."""
        cube = self
        for compare, bound in ((operator.ge, low), (operator.le, high)):
            if bound is not None:
                year_filter = compare(col("sale_year"), _year_of(level, bound))
                cube = cube._filter(level, compare(col(level), bound), year_filter)
        return cube

    def where(self, condition: Column) -> Self:
        """Filter facts by a condition on the fact table's columns."""
        self._require_facts()
        return replace(self, fact_filters=(*self.fact_filters, condition))

    def measured(self, *measures: str) -> Self:
        """Filter to facts where all the given measures are non-null."""
        return self.where(all_not_null(measures))

    def summarised(self, *dimensions: Dimension) -> Self:
        """Pre-aggregate the facts by these dimensions and serve queries from the materialized result.

        Multiple queries on the same dimensions then share a single scan of the fact table.
        """
        self._require_facts()
        totals = self._stored_facts().groupBy(
            *(dimension.id for dimension in dimensions)
        )
        totals = totals.agg(*self._aggregates(ADDITIVE_MEASURES))
        lookups = [
            (self._members(d, f"true AS known_{d.name}"), [d.id]) for d in dimensions
        ]
        return replace(self, summary=materialize(lookup_many(totals, lookups, "left")))

    def facts(self) -> DataFrame:
        """Return one row per matching fact, with a column for each level."""
        self._require_facts()

        def build_lookup(dimension: Dimension) -> DataFrame:
            levels = [
                level for level in self.levels if LEVELS[level].dimension == dimension
            ]
            return self._filtered(self._members(dimension), dimension).select(
                dimension.id, *levels
            )

        lookups = [
            (build_lookup(dimension), [dimension.id])
            for dimension in self._dimensions()
        ]
        return lookup_many(self._stored_facts(), lookups, row_id="sale_id")

    def cells(self, *measures: str) -> DataFrame:
        """Aggregate the given measures for each combination of level values that has facts."""
        if not measures:
            raise ValueError(f"name at least one measure from {sorted(CUBE_MEASURES)}")
        aggregates = self._aggregates(measures)
        df = self.facts() if self.summary is None else self._summary_rows(self.summary)
        return df.groupBy(*self.levels).agg(*aggregates)

    def _require_facts(self) -> None:
        if self.summary is not None:
            raise ValueError("a summarised cube no longer has single facts")

    @staticmethod
    def _require_text(level: str) -> None:
        if _get_by_name(LEVELS, level, "level").dimension.key_type != "string":
            raise ValueError(f"{level!r} holds no names")

    def _filter(self, level: str, condition: Column, year_filter: Column) -> Self:
        _get_by_name(LEVELS, level, "level")
        implied_filters = (year_filter,) if level in ("sale_year", "sale_date") else ()
        return replace(
            self,
            level_filters=(*self.level_filters, (level, condition)),
            year_filters=(*self.year_filters, *implied_filters),
        )

    def _aggregates(self, names: tuple[str, ...]) -> list[Column]:
        measures = {
            name: _get_by_name(CUBE_MEASURES, name, "measure") for name in names
        }
        return [
            (
                measure.from_facts() if self.summary is None else measure.from_cells()
            ).alias(name)
            for name, measure in measures.items()
        ]

    def _dimensions(self) -> list[Dimension]:
        """Return the dimensions in use, filtered ones first so later joins process fewer rows."""
        used_levels = [*(level for level, _ in self.level_filters), *self.levels]
        return list(dict.fromkeys(LEVELS[level].dimension for level in used_levels))

    def _stored_facts(self) -> DataFrame:
        facts_df = self.star.facts()
        # Warehouse facts are partitioned by year, so calendar filters allow partition pruning.
        if "sale_year" in facts_df.columns:
            facts_df = _apply_filters(facts_df, self.year_filters).drop("sale_year")
        return _apply_filters(facts_df, self.fact_filters)

    def _summary_rows(self, summary_df: DataFrame) -> DataFrame:
        for dimension in self._dimensions():
            if f"known_{dimension.name}" not in summary_df.columns:
                raise ValueError(f"the cube was summarised without {dimension.table}")
            summary_df = self._filtered(
                summary_df.where(f"known_{dimension.name}"), dimension
            )
        return summary_df

    def _members(self, dimension: Dimension, *extra_exprs: str) -> DataFrame:
        exprs = (
            level.expression
            for level in LEVELS.values()
            if level.dimension == dimension
        )
        return self.star.members(dimension).selectExpr(
            dimension.id, *exprs, *extra_exprs
        )

    def _filtered(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        filters = (
            cond
            for level, cond in self.level_filters
            if LEVELS[level].dimension == dimension
        )
        return _apply_filters(df, filters)


Source = str | Star | Cube


def open_cube(spark: SparkSession, source: Source) -> Cube:
    """Open a cube over a folder of tables or a `Star`. An existing cube is returned unchanged."""
    return source if isinstance(source, Cube) else Cube(open_star(spark, source))


def _apply_filters(df: DataFrame, conditions: Iterable[Column]) -> DataFrame:
    for condition in conditions:
        df = df.where(condition)
    return df


def _year_of(level: str, value: Any) -> Column:
    return year(lit(value)) if level == "sale_date" else lit(value)


def _get_by_name(registry: Mapping[str, Any], name: str, kind: str) -> Any:
    if name not in registry:
        raise ValueError(f"unknown {kind} {name!r}; choose from {sorted(registry)}")
    return registry[name]
