"""Licence detection from a file's own header or the nearest licence file in its ancestor folders.

Every line, sentence and paragraph is converted to a sparse TF-IDF vector of unigrams and bigrams
and compared with licence templates by cosine similarity, so notices are detected regardless of
position, line wrapping or comment syntax. IDF is computed over the licences rather than the input
files, so a licence is no harder to detect in a corpus where it is common.

Files without a notice inherit a licence through path joins. Each distinct folder is joined to its
ancestors that contain a licence file, and the result is attached to the files with a salted join.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from starcube.llm.arrays import (
    count_unique_values,
    mix64,
    offsets_to_segment_ids,
    split_batches,
    find_runs,
)
from starcube.llm.corpus import select_id_and_text, workspace
from starcube.llm.licence_templates import RIGHTS_RESERVED, build_default_templates
from starcube.llm.words import WordBatch, split_words
from starcube.operators.joins import lookup, lookup_counted
from starcube.sources.scratch import materialize

LicenceTexts = Mapping[str, Sequence[str]]

# SPDX value for a licence that is present but could not be identified.
UNIDENTIFIED = "NOASSERTION"
LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|html|lesser|lib))?$"
)

_IS_TERM_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_TERM_BITS = 36


@dataclass(frozen=True)
class _TemplateIndex:
    """TF-IDF index: `matrix` has a unit-length column per template and a row per sorted term.

    `idf` has one extra entry for out-of-vocabulary terms. `rank` weights each template's
    similarity when choosing between matches.
    """

    licences: list[str]
    terms: np.ndarray
    idf: np.ndarray
    matrix: np.ndarray
    rank: np.ndarray


def scan_licences(
    files: DataFrame, templates: LicenceTexts | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `path`, `licence`, `similarity`, `licence_path` and `origin` for each file.

    `origin` is "own" if a passage's cosine similarity to a template is at least `threshold`. If
    several licences match, the highest weighted similarity wins. Otherwise it is "inherited" from
    `licence_path`, the nearest licence file in the same folder or an ancestor, or "none" with null
    licence columns. A licence file that matches no template is NOASSERTION and shadows those in
    ancestor folders. Within a folder, the best-matching licence file wins, with ties broken by path.

    Paths are split on slashes, ignoring empty and "." components. A file with a null path cannot
    inherit a licence, and null or empty text has no notice. Text is never truncated. All rows are
    returned, including those with null or duplicate ids or paths. Other columns are ignored, and
    empty input produces empty output.
    """
    parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    matched_df = _match_licences(
        select_id_and_text(files, "path"),
        templates or build_default_templates(),
        threshold,
    )
    matched_df = matched_df.withColumn("parts", coalesce(parts, array()))
    file_name = coalesce(try_element_at("parts", lit(-1)), lit(""))
    is_licence_file = file_name.rlike(LICENCE_FILE_PATTERN)
    folder_parts = F.slice("parts", 1, greatest(size("parts") - 1, lit(0)))
    files_df = matched_df.withColumns(
        {
            # The first component is the root. Files with a null path get a separate root.
            "folder": array_prepend(
                folder_parts, when(isnull("path"), "?").otherwise("/")
            ),
            "is_licence_file": is_licence_file,
            "licence": coalesce("licence", when(is_licence_file, UNIDENTIFIED)),
        }
    )
    with workspace(files.sparkSession, "licences") as scratch:
        files_df = materialize(files_df.drop("parts"))
        nearest_df = materialize(_find_nearest_licence_files(files_df, scratch))

    own_licence = struct("licence", "similarity", col("path").alias("licence_path"))
    has_own = isnotnull("licence")
    resolved_licence = when(has_own, own_licence).otherwise(col("nearest"))
    origin = (
        when(has_own, "own").when(isnotnull("nearest"), "inherited").otherwise("none")
    )
    return (
        lookup_counted(files_df, nearest_df, ["folder"], "n_files", ["doc_id", "path"])
        .select(
            "doc_id", "path", resolved_licence.alias("found"), origin.alias("origin")
        )
        .select("doc_id", "path", "found.*", "origin")
    )


def _find_nearest_licence_files(files: DataFrame, scratch: str) -> DataFrame:
    """Return each `folder`, its `n_files` and the `nearest` licence file in or above it, if any."""
    licence_info = struct("licence", "similarity", col("path").alias("licence_path"))
    sort_key = struct(-zeroifnull("similarity"), "path", "licence")
    folder_licences = files.where("is_licence_file").groupBy(
        col("folder").alias("ancestor")
    )
    folder_licences = materialize(
        folder_licences.agg(min_by(licence_info, sort_key).alias("grant")), scratch
    )

    folders_df = materialize(
        files.groupBy("folder").agg(count("*").alias("n_files")), scratch
    )
    ancestors_df = folders_df.withColumn(
        "depth", explode(sequence(lit(1), size("folder")))
    )
    ancestors_df = ancestors_df.withColumn(
        "ancestor", F.slice("folder", 1, col("depth"))
    )
    nearest = max_by("grant", when(isnotnull("grant"), col("depth")))
    candidates_df = lookup(ancestors_df, folder_licences, ["ancestor"], "left")
    return candidates_df.groupBy("folder", "n_files").agg(nearest.alias("nearest"))


def _match_licences(
    files: DataFrame, licence_texts: LicenceTexts, threshold: float
) -> DataFrame:
    """Replace `text` with the best-matching `licence` and the matching passage's `similarity`."""
    index = _build_template_index(licence_texts)

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]), _IS_TERM_BYTE)
            hashes, row_ids = words.hashes(), offsets_to_segment_ids(words.offsets)
            matches = [
                _find_best_templates(hashes, p, index, threshold)
                for p in _find_passage_starts(words)
            ]
            first_words, template_ids, cosines = map(
                np.concatenate, zip(*matches, strict=True)
            )
            order = np.lexsort(
                [
                    template_ids,
                    -cosines * index.rank[template_ids],
                    row_ids[first_words],
                ]
            )
            best = order[find_runs(row_ids[first_words[order]])[0]]
            best_by_row = np.full(len(batch), -1)
            best_by_row[row_ids[first_words[best]]] = best
            match_indices = pa.array(best_by_row, mask=best_by_row < 0)
            licences = pa.array(index.licences).take(template_ids).take(match_indices)
            result = batch.drop_columns("text").append_column("licence", licences)
            yield result.append_column(
                "similarity", pa.array(cosines).take(match_indices)
            )

    return files.mapInArrow(
        match_batches, "doc_id bigint, path string, licence string, similarity double"
    )


def _find_passage_starts(words: WordBatch) -> list[np.ndarray]:
    """Return three masks marking the words that start a line, a sentence and a paragraph."""
    line_ids = np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts)
    n_newlines = np.diff(line_ids, prepend=0)
    n_newlines[words.offsets[:-1][words.counts > 0]] = 2
    # A period directly followed by a word, as in 2.0, does not end a sentence.
    ends = words.ends[:-1]
    after_period = np.zeros(len(n_newlines), bool)
    after_period[1:] = (words.data[ends] == ord(".")) & (words.starts[1:] > ends + 1)
    return [n_newlines >= 1, after_period | (n_newlines >= 2), n_newlines >= 2]


def _count_terms(hashes: np.ndarray, passage_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the passage id, term hash and count of each unigram and bigram, sorted by passage."""
    is_bigram = passage_ids[1:] == passage_ids[:-1]
    terms = (
        np.concatenate([hashes, (mix64(hashes[:-1]) + hashes[1:])[is_bigram]])
        >> 64 - _TERM_BITS
    )
    term_passage_ids = np.concatenate([passage_ids, passage_ids[1:][is_bigram]])
    keys, counts = count_unique_values(
        term_passage_ids << _TERM_BITS | terms.view(np.int64)
    )
    return keys >> _TERM_BITS, keys & (1 << _TERM_BITS) - 1, counts


def _find_best_templates(
    hashes: np.ndarray,
    is_passage_start: np.ndarray,
    templates: _TemplateIndex,
    threshold: float,
) -> tuple[np.ndarray, ...]:
    """Return the first word, best template and cosine of each passage that meets the threshold."""
    passage_ids, terms, counts = _count_terms(hashes, np.cumsum(is_passage_start) - 1)
    n_terms = len(templates.terms)
    term_ids = (
        pc.index_in(terms, pa.array(templates.terms)).fill_null(n_terms).to_numpy()
    )
    weights = counts * templates.idf[term_ids]
    squared_norms = np.bincount(passage_ids, weights**2)
    # Prune early: the cosine is at most the fraction of the norm within the template vocabulary.
    may_match = (
        np.bincount(passage_ids, weights**2 * (term_ids < n_terms))
        >= threshold**2 * squared_norms
    )
    candidates = np.flatnonzero(may_match[passage_ids] & (term_ids < n_terms))
    starts, ends = find_runs(passage_ids[candidates])
    template_ids = np.zeros(len(starts), np.int64)
    cosines = np.zeros(len(starts))
    for i, (start, end) in enumerate(zip(starts, ends, strict=True)):
        entries = candidates[start:end]
        dot_products = weights[entries] @ templates.matrix[term_ids[entries]]
        template_ids[i], cosines[i] = dot_products.argmax(), dot_products.max()
    passage_ids = passage_ids[candidates[starts]]
    cosines = (cosines / np.sqrt(squared_norms[passage_ids])).round(9)
    is_match = cosines >= threshold
    return (
        np.flatnonzero(is_passage_start)[passage_ids[is_match]],
        template_ids[is_match],
        cosines[is_match],
    )


def _build_template_index(licence_texts: LicenceTexts) -> _TemplateIndex:
    pairs = [
        (licence, text)
        for licence in sorted(licence_texts)
        for text in licence_texts[licence]
    ]
    licences, texts = map(list, zip(*pairs, strict=True))
    words = split_words(pc.ascii_lower(pa.array(texts)), _IS_TERM_BYTE)
    template_ids, term_hashes, counts = _count_terms(
        words.hashes(), offsets_to_segment_ids(words.offsets)
    )
    terms, term_ids = np.unique(term_hashes, return_inverse=True)
    matrix = np.zeros((len(terms), len(texts)))
    matrix[term_ids, template_ids] = counts

    doc_freq = sum(
        matrix[:, np.equal(licences, licence)].any(axis=1) for licence in licence_texts
    )
    idf = 1 + np.log((1 + len(licence_texts)) / (1 + np.append(doc_freq, 0)))
    matrix *= idf[:-1, None]
    norms = np.maximum(np.linalg.norm(matrix, axis=0), 1)
    rank = np.where(np.equal(licences, RIGHTS_RESERVED), 0.1, norms)
    return _TemplateIndex(licences, terms, idf, matrix / norms, rank)
