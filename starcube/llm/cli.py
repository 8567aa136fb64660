"""Run one text operator and write its full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcube.llm import queries
from starcube.llm.licences import scan_licences
from starcube.llm.pieces import decode_documents, load_vocabulary
from starcube.llm.warc import convert_arc_to_warc
from starcube.session import build_session
from starcube.sources import files


def file_licences(spark: SparkSession, table: str) -> DataFrame:
    """Detect the licence of each file in a Parquet table of `doc_id`, `path` and `text`."""
    return scan_licences(spark.read.parquet(table))


def decoded_pieces(spark: SparkSession, table: str) -> DataFrame:
    """Decode a Parquet table of `doc_id` and `piece_ids` back into text."""
    return decode_documents(spark.read.parquet(table), load_vocabulary())


JOBS = {
    job.__name__: job
    for job in (
        queries.quality_verdicts,
        queries.document_languages,
        queries.toxicity_scores,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.repeated_bytes,
        queries.contaminated_documents,
        queries.sampled_pieces,
        decoded_pieces,
        file_licences,
        convert_arc_to_warc,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    summaries = (
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="starcube.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "input", help="the folder that holds documents.parquet, unless stated"
    )
    parser.add_argument("output", help="the folder for the result")
    options = parser.parse_args(argv)

    job, spark = JOBS[options.job], build_session()
    if job is convert_arc_to_warc:
        corrupt_records_df = job(spark, options.input, options.output)
        files.write_output(corrupt_records_df, f"{options.output.rstrip('/')}-damage")
    else:
        files.write_output(job(spark, options.input), options.output)
