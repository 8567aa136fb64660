"""Helpers for building small document tables. All texts in these tests are synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# The operators' internal column names, plus case variants and names that need escaping.
COLLIDING_COLUMN_NAMES = (
    "doc copies spans start end key kept host n_words n_removed n_shingles seed tokens at mask "
    "substitutions item_ids score label licence folder other_0 other_3 _salt _origin a.b `c` "
    "TEXT Doc_Id Source LANG"
).split()


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and extra string columns, in up to three partitions."""
    fields = [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", *extra_columns)),
    ]
    schema = pa.schema(fields)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_colliding_columns(docs_df: DataFrame) -> DataFrame:
    """Add a literal column for each of `COLLIDING_COLUMN_NAMES`, with its name as the value."""
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate random words. Different seeds share no passage unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):03}" for _ in range(n_words))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each of `positions` with `mark` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def rank(doc_id: int | None) -> float:
    """Return a sort key for a document ID, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def edge_case_rows(text: str) -> list[Document]:
    """Return rows with null and empty values, unusual characters, and duplicate IDs and rows."""
    return [
        (900, None),
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r"),
        (903, "one"),
        (904, "Ünï code 😀 \x00 \x1c ▁mark İ"),
        (905, text),
        (905, text),
        (905, random_text(905, 40)),
        (None, text),
        (None, random_text(906, 40)),
        (None, None),
        (-(2**63), random_text(907, 30)),
    ]


def query_sample_rows(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the text tables in `folder` and return its rows."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return connection.execute(sql).fetchall()
