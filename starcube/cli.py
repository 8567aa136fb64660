"""Clean, load and analyse produce market reports."""

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starcube.cleaning.job import (
    StagingPaths,
    clean_extract_folder,
    clean_raw,
    clean_whole_files,
)
from starcube.cleaning.rules import FormatOptions
from starcube.loading import revise
from starcube.loading.convert import get_loadable_rows
from starcube.loading.job import LOAD_MODES, LoadOptions, import_star, load
from starcube.loading.members import MemberLoader
from starcube.model import EXCLUDED_YEAR, FACT_TABLE, REQUIRED_DIMENSIONS
from starcube.plans.cube import CUBE_MEASURES, LEVELS
from starcube.quality.repair import repair
from starcube.queries import QUERIES, get_input_param
from starcube.reporting.explore import CubeRequest, cube_request
from starcube.reporting.report import olap_report
from starcube.session import build_session
from starcube.sources import files
from starcube.sources.extracts import read_lines
from starcube.sources.staged import read_staged_csv
from starcube.sources.tables import Star, TableFolder
from starcube.sources.warehouse import LoadLogEntry, Warehouse
from starcube.streaming import ingest, resent, totals
from starcube.streaming.arrivals import (
    StreamConfig,
    read_file_path_stream,
    read_parquet_stream,
    await_queries,
)
from starcube.workflows.delivery import STAGES, Delivery

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    options = _build_parser().parse_args(argv)
    options.command(build_session(), options)


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a folder of CSV extracts or typed raw rows and write the result as staged CSV."""
    path_prefix = options.staged.rstrip("/")
    quarantine_path = options.quarantine or f"{path_prefix}-quarantine"
    staging_paths = StagingPaths(
        options.staged, quarantine_path, options.codes or f"{path_prefix}-codes"
    )
    clean_args = (staging_paths, options.excluded_year, _build_format_options(options))
    if options.parquet:
        clean_raw(spark.read.parquet(options.raw), *clean_args)
    elif options.whole_files:
        outcomes_df = clean_whole_files(read_lines(spark, options.raw), *clean_args)
        outcomes_df.groupBy("outcome").count().show()
    else:
        clean_extract_folder(spark, options.raw, *clean_args)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of staged rows into a warehouse, creating the warehouse if needed."""
    load_options = LoadOptions(
        name=options.name,
        mode=options.mode,
        year=options.year,
        whole_batches=options.whole_batches,
        add_members=not options.known_members,
        fold_regions=options.fold_regions,
        repeatable_ids=options.repeatable_ids,
    )
    staged_df = _read_staged(spark, options)
    warehouse = Warehouse(spark, options.database, options.location)
    _print_commit_message(load(staged_df, warehouse, load_options), warehouse)


def _upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert resent and corrected reports: update matching facts and insert the rest."""
    warehouse = Warehouse.existing(spark, options.database, options.location)
    _print_commit_message(
        revise.upsert(_read_staged(spark, options), warehouse), warehouse
    )


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay quarantined rows whose missing dimension members have since been added."""
    warehouse = Warehouse.existing(spark, options.database, options.location)
    _print_commit_message(revise.replay(warehouse), warehouse)


def _add_members(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add members from staged rows to the selected dimensions without loading any facts."""
    warehouse = Warehouse.existing(spark, options.database, options.location)
    loadable_df = get_loadable_rows(_read_staged(spark, options))
    for dimension in REQUIRED_DIMENSIONS:
        if dimension.name in options.to:
            MemberLoader(warehouse).add(loadable_df, dimension)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a star schema from a folder of tables into an empty warehouse."""
    warehouse = Warehouse(spark, options.database, options.location)
    import_star(TableFolder(spark, options.tables), warehouse)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a repaired copy of a star schema to an empty warehouse and print the change counts."""
    target_warehouse = Warehouse(spark, options.into, options.into_location)
    repair(_open_star(spark, options), target_warehouse).groupBy(
        "table_name", "action"
    ).count().show()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the twelve-section text report."""
    olap_report(spark, _open_star(spark, options), options.report)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean, load and report on one delivery, resuming at the first incomplete stage."""
    raw_source = spark.read.parquet(options.raw) if options.parquet else options.raw
    warehouse = Warehouse(spark, options.database, options.location)
    delivery_args = (
        options.excluded_year,
        options.codes,
        _build_format_options(options),
    )
    Delivery(raw_source, warehouse, options.work, *delivery_args).run(options.stage)


def _cube(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute cube cells for the given levels, filters and measures."""
    request = CubeRequest(
        levels=options.by,
        measures=options.measures,
        slices={level: values for level, *values in options.slice},
        ranges={level: (low, high) for level, low, high in options.between},
        fold_places=options.fold_places,
    )
    _write_or_show(cube_request(spark, _open_star(spark, options), request), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query."""
    query = QUERIES[options.name]
    if get_input_param(query) == "folder" and not options.tables:
        raise SystemExit(f"{options.name} reads deliveries, so it needs --tables")
    source = options.tables or _open_star(spark, options)
    _write_or_show(query(spark, source, **dict(options.set)), options)


def _stream_clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a stream of raw rows or CSV extracts into OUTPUT/staged and OUTPUT/quarantine."""
    stream_config = StreamConfig(options.checkpoint, options.every)
    clean_args = (
        StagingPaths.inside(options.output),
        stream_config,
        options.excluded_year,
        _build_format_options(options),
    )
    if options.csv:
        file_paths_df = read_file_path_stream(spark, options.landing, options.max_files)
        await_queries(ingest.clean_extract_stream(file_paths_df, *clean_args))
    else:
        raw_df = read_parquet_stream(
            spark, options.landing, "raw_sales", options.max_files
        )
        await_queries(*ingest.clean_stream(raw_df, *clean_args))


def _stream_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a stream of staged CSV or Parquet files into a warehouse."""
    file_paths_df = read_file_path_stream(spark, options.landing, options.max_files)
    warehouse = Warehouse(spark, options.database, options.location)
    stream_config = StreamConfig(options.checkpoint, options.every)
    await_queries(ingest.load_file_stream(file_paths_df, warehouse, stream_config))


def _stream_resent(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deduplicate a stream of staged rows into OUTPUT/passed, routing resends to OUTPUT/held."""
    staged_df, stream_config = _open_input_stream(spark, options, "staged_sales")
    await_queries(
        resent.ResendDeduplicator(spark, options.output).start(staged_df, stream_config)
    )


def _stream_monthly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Maintain monthly totals per region from a stream of staged rows."""
    staged_df, stream_config = _open_input_stream(spark, options, "staged_sales")
    await_queries(
        totals.LiveMonthlyVolume(spark, options.output).start(staged_df, stream_config)
    )


def _stream_top(spark: SparkSession, options: argparse.Namespace) -> None:
    """Maintain the top regions per year from a stream of facts."""
    facts_df, stream_config = _open_input_stream(spark, options, FACT_TABLE)
    aggregator = totals.LiveTopRegions(spark, options.output)
    await_queries(aggregator.start(facts_df, _open_star(spark, options), stream_config))


def _stream_cumulative(spark: SparkSession, options: argparse.Namespace) -> None:
    """Maintain the cumulative volume per region from a stream of facts."""
    facts_df, stream_config = _open_input_stream(spark, options, FACT_TABLE)
    aggregator = totals.LiveCumulativeVolume(spark, options.output)
    await_queries(aggregator.start(facts_df, _open_star(spark, options), stream_config))


def _open_star(spark: SparkSession, options: argparse.Namespace) -> Star:
    if options.tables:
        return TableFolder(spark, options.tables)
    return Warehouse.existing(spark, options.database, options.location)


def _read_staged(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.parquet:
        return spark.read.parquet(options.staged)
    return read_staged_csv(spark, options.staged)


def _build_format_options(options: argparse.Namespace) -> FormatOptions:
    date_formats = tuple(options.date_format)
    return FormatOptions(
        date_formats, options.any_number, options.extra_columns, prices_in_cents=True
    )


def _print_commit_message(log_entry: LoadLogEntry, warehouse: Warehouse) -> None:
    print(f"load {log_entry.load_no} of {warehouse.database} is committed")


def _open_input_stream(
    spark: SparkSession, options: argparse.Namespace, table: str
) -> tuple[DataFrame, StreamConfig]:
    stream_df = read_parquet_stream(spark, options.landing, table, options.max_files)
    return stream_df, StreamConfig(options.checkpoint, options.every)


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        files.write_output(result_df, options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcube", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *argument_groups: Callable) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_arguments in argument_groups:
            add_arguments(subparser)

    add_command(
        "clean", _clean, _add_raw_arguments, _add_clean_arguments, _add_format_arguments
    )
    add_command(
        "load",
        _load,
        _add_staged_arguments,
        _add_load_arguments,
        _add_warehouse_arguments,
    )
    add_command("upsert", _upsert, _add_staged_arguments, _add_warehouse_arguments)
    add_command(
        "add-members",
        _add_members,
        _add_staged_arguments,
        _add_member_arguments,
        _add_warehouse_arguments,
    )
    add_command("replay", _replay, _add_warehouse_arguments)
    add_command(
        "import", _import, _positional_argument("tables"), _add_warehouse_arguments
    )
    add_command("repair", _repair, _add_star_arguments, _add_repair_arguments)
    add_command("report", _report, _positional_argument("report"), _add_star_arguments)
    add_command(
        "run",
        _run,
        _add_raw_arguments,
        _add_run_arguments,
        _add_format_arguments,
        _add_warehouse_arguments,
    )
    add_command(
        "cube", _cube, _add_cube_arguments, _add_star_arguments, _add_result_arguments
    )
    add_command(
        "query",
        _query,
        _add_query_arguments,
        _add_star_arguments,
        _add_result_arguments,
    )
    file_sink_groups = (_add_stream_arguments, _positional_argument("output"))
    add_command(
        "stream-clean",
        _stream_clean,
        *file_sink_groups,
        _add_extract_arguments,
        _add_format_arguments,
    )
    add_command(
        "stream-load", _stream_load, _add_stream_arguments, _add_warehouse_arguments
    )
    add_command("stream-resent", _stream_resent, *file_sink_groups)
    add_command("stream-monthly", _stream_monthly, *file_sink_groups)
    add_command("stream-top", _stream_top, *file_sink_groups, _add_star_arguments)
    add_command(
        "stream-cumulative", _stream_cumulative, *file_sink_groups, _add_star_arguments
    )
    return parser


def _positional_argument(name: str) -> Callable[[argparse.ArgumentParser], object]:
    return lambda parser: parser.add_argument(name, help=f"the {name} folder")


def _add_raw_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("raw", help="the folder of the delivery")
    parser.add_argument(
        "--parquet", action="store_true", help="it holds typed raw rows, not CSV"
    )
    parser.add_argument(
        "--codes", help="where to keep the type codes, if not beside the output"
    )


def _add_extract_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--csv", action="store_true", help="CSV extracts arrive, not typed rows"
    )


def _add_format_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--excluded-year", type=int, default=EXCLUDED_YEAR)
    parser.add_argument(
        "--date-format", action="append", default=[], help="such as M/d/yyyy"
    )
    parser.add_argument(
        "--any-number", action="store_true", help="accept forms such as 1e6"
    )
    parser.add_argument(
        "--extra-columns", action="store_true", help="keep city_name and the like"
    )


def _add_clean_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("staged", help="the folder for the staged files")
    parser.add_argument(
        "--quarantine", help="the folder for unreadable rows [STAGED-quarantine]"
    )
    parser.add_argument(
        "--whole-files", action="store_true", help="take CSV files all or nothing"
    )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "work", help="this delivery's own folder, for its outputs and progress"
    )
    parser.add_argument(
        "--stage", action="append", choices=STAGES, help="run only this stage"
    )


def _add_staged_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("staged", help="the folder of staged files")
    parser.add_argument(
        "--parquet", action="store_true", help="it holds batches, not CSV"
    )


def _add_member_arguments(parser: argparse.ArgumentParser) -> None:
    dimension_names = [dimension.name for dimension in REQUIRED_DIMENSIONS]
    parser.add_argument(
        "--to", nargs="+", choices=dimension_names, required=True, help="the dimensions"
    )


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--name", help="commit a load of this name at most once")
    parser.add_argument("--mode", choices=LOAD_MODES, default="append")
    parser.add_argument("--year", type=int, help="load, and overwrite, only this year")
    parser.add_argument(
        "--whole-batches", action="store_true", help="take batches all or nothing"
    )
    parser.add_argument(
        "--known-members", action="store_true", help="add no dimension members"
    )
    parser.add_argument(
        "--fold-regions", action="store_true", help="ignore case and accents"
    )
    parser.add_argument(
        "--repeatable-ids", action="store_true", help="sort before numbering"
    )


def _add_warehouse_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--database", required=True, help="the name of the warehouse")
    parser.add_argument("--location", help="its folder, unless a metastore knows it")


def _add_star_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="a folder that holds each table as NAME.parquet"
    )
    source_group.add_argument("--database", help="the name of a warehouse")
    parser.add_argument(
        "--location", help="the warehouse's folder, unless a metastore knows it"
    )


def _add_repair_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--into", required=True, help="the name of the new warehouse")
    parser.add_argument("--into-location", help="its folder")


def _add_cube_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--by", nargs="+", choices=LEVELS, default=[])
    parser.add_argument(
        "--measures", nargs="+", choices=CUBE_MEASURES, default=["total_volume"]
    )
    append_kwargs = {"action": "append", "default": []}
    parser.add_argument(
        "--slice", nargs="+", metavar=("LEVEL", "VALUE"), **append_kwargs
    )
    parser.add_argument(
        "--between", nargs=3, metavar=("LEVEL", "LOW", "HIGH"), **append_kwargs
    )
    parser.add_argument(
        "--fold-places", action="store_true", help="ignore case and accents"
    )


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument(
        "--set", type=_parse_parameter, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"{name}\n    {inspect.getdoc(q).splitlines()[0]}"
        for name, q in QUERIES.items()
    )
    parser.epilog = "\n".join(summaries)


def _add_result_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this folder as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="otherwise, print this many rows"
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("landing", help="the folder in which files arrive")
    parser.add_argument(
        "--checkpoint", required=True, help="the folder that keeps the progress"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--max-files", type=int, help="the most files to take in one micro-batch"
    )
