"""Rule-based quality filtering at the document and host level.

Documents that are too short or too repetitive fail the base rules and are rejected. The base rules
and three softer rules count towards the host's failure rate. That rate is shrunk towards the mean
over all hosts using a fitted beta prior, so a few bad pages do not exclude a small host. If a host's
smoothed rate is too high, all its documents are rejected. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from starcube.llm.corpus import (
    select_id_and_text,
    transform_preserving_columns,
    evaluate_once,
    workspace,
)
from starcube.llm.words import WORD_PATTERN, extract_words
from starcube.operators.joins import lookup_counted
from starcube.sources.scratch import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Percentages are of a document's words, or of its lines with a word."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (3, 12)
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `QUALITY_METRICS`, `base_failed`, `kept`, `host` and `host_failure_rate`.

    `word_chars` counts the code points in words, `n_dup_lines` the lines that contain a word and
    duplicate an earlier line, and `n_repeat_words` the words covered by a repeated n-gram.

    The host is parsed from the URL in `source`, falling back to `source` itself, and lowercased.
    Rows with a null source have no host and are subject only to the base rules. Null or empty text
    has no words and fails. Text is never truncated. All rows are counted and returned, including
    those with null or duplicate ids. Values exactly at a threshold pass. Other columns are ignored,
    and empty input produces empty output.
    """
    metrics_df = _with_quality_metrics(select_id_and_text(docs, "source"), rules).drop(
        "text", "source"
    )
    evaluated_df = _with_verdicts(metrics_df, rules)
    return evaluated_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "host", "host_failure_rate"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns unchanged."""

    def apply_filter(df: DataFrame) -> DataFrame:
        return _with_verdicts(_with_quality_metrics(df, rules), rules).where("kept")

    return transform_preserving_columns(
        docs, ["doc_id", "text", "source"], apply_filter
    )


def shrink_failure_rates(hosts_df: DataFrame) -> DataFrame:
    """Add `host_failure_rate`, the posterior mean, given `n_docs` and `n_failed` per host.

    The beta prior is fitted by the method of moments. Hosts are weighted equally regardless of
    size, and the sampling variance expected for small hosts is subtracted first.
    """
    rate = col("n_failed") / col("n_docs")
    moments = hosts_df.agg(avg(rate), var_samp(rate), avg(1 / col("n_docs"))).first()
    mean, variance, mean_inv_size = (value or 0.0 for value in moments)
    between_host_var = variance - mean * (1 - mean) * mean_inv_size
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    strength = max_strength
    if between_host_var > 0:
        strength = min(
            max(
                mean * (1 - mean) * (1 - mean_inv_size) / between_host_var - 1,
                min_strength,
            ),
            max_strength,
        )
    posterior_mean = (col("n_failed") + mean * strength) / (col("n_docs") + strength)
    return hosts_df.withColumn("host_failure_rate", posterior_mean)


def _with_verdicts(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    with workspace(metrics_df.sparkSession, "quality"):
        keyed_df = materialize(
            metrics_df.withColumn("host_key", coalesce("host", lit("")))
        )
        counts = (count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
        hosts_df = materialize(keyed_df.groupBy("host_key").agg(*counts))
    # Rows without a host get no rate, but keep their count so that their key is salted if skewed.
    is_missing_host = col("host_key") == ""
    rates_df = shrink_failure_rates(hosts_df.where(~is_missing_host))
    rates_df = rates_df.unionByName(
        hosts_df.where(is_missing_host), allowMissingColumns=True
    )
    joined_df = lookup_counted(
        keyed_df, rates_df, ["host_key"], "n_docs", ["doc_id", "word_chars"]
    )
    host_failed = col("host_failure_rate") > rules.max_host_failure_rate
    return joined_df.withColumn(
        "kept", ~col("base_failed") & (is_missing_host | ~host_failed)
    )


def _with_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    tokenized = array(struct(extract_words(text).alias("words"), lines.alias("lines")))
    metrics_df = docs.select("*", inline(transform(tokenized, compute_metrics)))

    n_words, (min_length, max_length) = col("n_words"), rules.mean_word_length
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (100 * col("n_symbols") > rules.max_symbol_percent * n_words)
        | (100 * col("n_dup_lines") > rules.max_dup_line_percent * col("n_lines"))
        | ~col("word_chars").between(min_length * n_words, max_length * n_words)
    )
    source = col("source").cast("string")
    host = nullif(lower(coalesce(try_parse_url(source, lit("HOST")), source)), lit(""))
    return metrics_df.withColumns(
        {"base_failed": base_failed, "failed": failed, "host": host}
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once in `words`."""
    starts = sequence(lit(1), size(words) - (ngram_size - 1))

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", F.slice(words, start, ngram_size))
        return struct(ngram.alias("passage"), start.alias("start"))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + step)["passage"] for step in (-1, 1)
            )
            return (item["passage"] == prev_ngram) | (item["passage"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeats: Column) -> Column:
        # Each n-gram adds the words up to the next one; `least` ignores the null after the last.
        max_length = lit(ngram_size)
        lengths = transform(
            repeats, lambda pos, i: least(get(repeats, i + 1) - pos, max_length)
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    # Distinct hashes imply distinct n-grams, which lets most texts skip the n-gram sort.
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )
    repeats = evaluate_once(
        sort_array(transform(starts, build_ngram)), find_repeated_starts
    )
    return (
        when(size(words) <= ngram_size, 0)
        .when(size(array_distinct(hashes)) == size(words) - (ngram_size - 1), 0)
        .otherwise(evaluate_once(repeats, count_covered_words))
    )
