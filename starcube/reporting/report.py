"""Reporting job that combines query results into one ordered text report, written in parallel."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct

from starcube.model import CITY, DATE, REGION
from starcube.operators.frames import create_small_df, union_all
from starcube.operators.numbering import number_runs, repeat_rows
from starcube.plans.cube import Source, open_cube
from starcube.reporting import standard
from starcube.sources import files, scratch

# Section title template. The leading and trailing spaces are part of the format.
TITLE_LINE = " ==== {} ==== "


@dataclass(frozen=True, eq=False)
class Section:
    """A titled query result whose lines are sorted ascending by `order`, then by line text.

    `copies` optionally names a column holding each row's repeat count. It is not rendered.
    """

    title: str
    rows: DataFrame
    order: Sequence[Column | str] = ()
    copies: str | None = None


def region_sections(spark: SparkSession, source: Source) -> list[Section]:
    """Build the twelve sections of the standard report, which share one fact table scan."""
    cube = open_cube(spark, source).summarised(DATE, REGION)
    volume_desc = (isnull("total_volume"), -col("total_volume"), "region")
    monthly = standard.region_months_of_year(spark, cube)
    cumulative = standard.cumulative_volume_by_day(spark, cube)
    # Report consumers rely on these titles and this order to locate sections.
    return [
        Section("Roll Down Results", standard.volume_by_quarter(spark, cube)),
        Section("Drill Up Results", standard.volume_by_year(spark, cube)),
        Section("Dice Results 1", standard.dice_region_year(spark, cube)),
        Section("Dice Results 2", standard.dice_region_month(spark, cube)),
        Section("Quarterly Sales Records", standard.quarters_of_year(spark, cube)),
        Section("Region Sales Records", standard.regions_of_year(spark, cube)),
        Section("Specific Region Sales Records", monthly, ["Month"]),
        Section("Yearly Sales Records", standard.volume_by_year_range(spark, cube)),
        Section("OLAP Results", standard.region_year_slice(spark, cube)),
        Section("Top Regions Records", standard.top_regions(spark, cube), volume_desc),
        Section("Windowing Records", cumulative, ["region", "date"], copies="facts"),
        Section("Window Records", standard.price_vs_adjacent_years(spark, cube)),
    ]


def city_sections(spark: SparkSession, source: Source) -> list[Section]:
    """Build the sections of the city report from the standard city queries."""
    cube = open_cube(spark, source).summarised(DATE, CITY)
    return [
        Section("One City In One Year", standard.dice_city_year(spark, cube)),
        Section("One City In One Month", standard.dice_city_month(spark, cube)),
        Section("Cities Of One Year", standard.cities_of_year(spark, cube)),
        Section(
            "Months Of One City", standard.city_months_of_year(spark, cube), ["Month"]
        ),
    ]


def report_lines(spark: SparkSession, sections: Sequence[Section]) -> DataFrame:
    """Render the report as `line_no`, `section_no` and `line_text`, sorted by line number.

    Repeated lines are sorted and numbered as one row, and expanded only at the end.
    """
    numbered_sections = list(enumerate(sections, start=1))
    title_rows = [
        {
            "section_no": no,
            "is_row": False,
            "line_text": TITLE_LINE.format(s.title),
            "copies": 1,
        }
        for no, s in numbered_sections
    ]
    schema = "section_no int, is_row boolean, line_text string, copies bigint"
    section_dfs = (_render_section(no, section) for no, section in numbered_sections)
    lines = union_all([create_small_df(spark, title_rows, schema), *section_dfs])

    sort_keys = [f"key_{no}" for no, section in numbered_sections if section.order]
    order_by = ["section_no", "is_row", *sort_keys, "line_text"]
    lines = number_runs(lines, "first_line", order_by, "copies")
    return repeat_rows(lines, "copies", ["first_line"]).select(
        (col("first_line") + col("copy_no")).alias("line_no"), "section_no", "line_text"
    )


def write_report(
    spark: SparkSession, sections: Sequence[Section], folder: str
) -> DataFrame:
    """Write the report, overwriting any existing one, and return its lines.

    Concatenating the part files in name order gives the full report text.
    """
    lines = report_lines(spark, sections)
    files.write_output(lines.select("line_text"), folder, "text")
    return lines


def olap_report(
    spark: SparkSession, source: Source, report_folder: str | None = None
) -> DataFrame:
    """Write the standard report to `report_folder` or a scratch folder and return its lines."""
    folder = report_folder or scratch.create_scratch_folder(spark, "report")
    return write_report(spark, region_sections(spark, source), folder)


def city_report(
    spark: SparkSession, source: Source, report_folder: str | None = None
) -> DataFrame:
    """Write the city report to `report_folder` or a scratch folder and return its lines."""
    folder = report_folder or scratch.create_scratch_folder(spark, "report")
    return write_report(spark, city_sections(spark, source), folder)


def _render_section(section_no: int, section: Section) -> DataFrame:
    output_columns = [name for name in section.rows.columns if name != section.copies]
    values_sql = ", ".join(
        f"coalesce(CAST(`{name}` AS string), 'NULL')" for name in output_columns
    )
    sort_key = (
        [struct(*section.order).alias(f"key_{section_no}")] if section.order else []
    )
    return section.rows.select(
        expr(f"{section_no} AS section_no"),
        expr("true AS is_row"),
        expr(f"'(' || concat_ws(', ', {values_sql}) || ')' AS line_text"),
        expr(f"{section.copies or '1L'} AS copies"),
        *sort_key,
    )
