"""Repetition rules: how much of a text lies inside repeated word runs and lines.

Texts that repeat themselves teach a model to repeat itself. Every run of 3, 5
and 10 words and every line gets a hash; the characters inside runs and lines
that occur more than once in the same text are measured, and a text goes if
too large a part of it is repetition, or if it is very short.

Null and empty texts have no words and are rejected. Each row is judged on its
own, so repeated rows and repeated or null ids change nothing, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.text import TextBlock, blocks, covered, mix, per_document, repeated, seen_earlier

SYMBOLS = b"#*$%&|<>"
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, "
          "repeated_5 double, repeated_10 double, repeated_lines double")


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of a text worth keeping; shares are of the characters in words."""

    min_words: int = 50
    max_repeat_words_percent: int = 50
    max_in_runs_of_5: float = 0.5
    max_in_runs_of_10: float = 0.5
    max_in_lines: float = 0.5


def measure(texts: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """The figures of each text and the verdict on it."""
    block = TextBlock(texts)
    data, offsets, words = block.data, block.offsets, block.word_offsets
    n_words = np.diff(words)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = letters[block.word_end] - letters[block.word_start]
    word_chars = per_document(chars, words)
    own = mix(np.arange(block.count, dtype=np.uint64) + np.uint64(1))

    def in_repeated_runs(width: int) -> np.ndarray:
        first, key = block.windows(width)
        first = first[repeated(key ^ own[block.word_doc[first]])]
        return covered(first, first + width, len(chars))

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([offsets[1:], breaks]))
    line_words = np.searchsorted(block.word_start, np.stack([line_start, line_end]))
    with_words = line_words[1] > line_words[0]
    line_start, line_end, line_words = line_start[with_words], line_end[with_words], line_words[:, with_words]
    line_doc = block.word_doc[line_words[0]]
    line_key = block.hashes.of(line_start, line_end) ^ own[line_doc]
    in_lines = covered(*line_words[:, repeated(line_key)], len(chars))

    repeat_words = per_document(in_repeated_runs(3), words)
    share = lambda inside: per_document(chars * inside, words) / np.maximum(word_chars, 1)
    shares = [share(in_repeated_runs(5)), share(in_repeated_runs(10)), share(in_lines)]
    failed = (n_words < rules.min_words) | (100 * repeat_words > rules.max_repeat_words_percent * n_words)
    limits = (rules.max_in_runs_of_5, rules.max_in_runs_of_10, rules.max_in_lines)
    kept = ~failed & np.all([s <= limit for s, limit in zip(shares, limits, strict=True)], axis=0)
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": per_document(symbol[data], offsets),
        "n_dup_lines": np.bincount(line_doc[seen_earlier(line_key)], minlength=block.count),
        "n_repeat_words": repeat_words, "base_failed": failed, "kept": kept,
        "repeated_5": shares[0], "repeated_10": shares[1], "repeated_lines": shares[2],
    }


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """One row per row of ``docs`` with its figures and whether it is kept."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            figures = measure(batch.column("text"), rules)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **figures})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def drop_repetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield batch.filter(pa.array(measure(batch.column("text"), rules)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return repetition_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
