"""Remove passages that an earlier document already holds, by looking up word runs in the corpus.

Every block of the corpus files its runs of 13 words under their hash. Each run
of a document is looked up there, and the words of the runs that a document with
a smaller id holds are removed. A factor is an unbroken stretch of removed
words; its runs may come from different documents.

Null and empty texts have no words. Rows that repeat an id don't count as
earlier than each other; a null id counts as the smallest. All runs are judged
on the texts as they came, not on what is left of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.lookup import answers_of, distinct, documents_of, held_by_smaller, ids_of, look_up, write_blocks
from panelkit.llm.text import TextBlock, covered


def parse_against_corpus(docs: DataFrame, width: int = 13) -> DataFrame:
    """Per row of ``docs``: its words, how many lie in factors, the factors, and the text left."""
    def ask(batch: pa.RecordBatch):
        block = TextBlock(batch.column("text"))
        first, key = block.windows(width)
        keys, at, _, _ = distinct(key)
        return keys, ids_of(batch)[block.word_doc[first[at]]].view(np.uint64)

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for payload, answers in zip(rows.column("payload"), rows.column("held"), strict=True):
                batch = documents_of(payload)
                block, ids = TextBlock(batch.column("text")), ids_of(batch)
                first, key = block.windows(width)
                _, at, which, _ = distinct(key)
                owner = ids[block.word_doc[first]]
                held = answers_of(answers).astype(bool)[which] | (owner > owner[at][which])
                copied = covered(first[held], first[held] + width, len(block.word_start))
                yield report(batch, block, copied)

    def report(batch: pa.RecordBatch, block: TextBlock, copied: np.ndarray) -> pa.RecordBatch:
        data, words = block.data.tobytes(), block.word_offsets.tolist()
        start, end = block.word_start, block.word_end
        kept, removed, factors = [], [], []
        for a, b in zip(words[:-1], words[1:], strict=True):
            own = copied[a:b]
            left = np.flatnonzero(~own) + a
            kept.append(b" ".join([data[i:j] for i, j in zip(start[left].tolist(), end[left].tolist(), strict=True)]).decode())
            removed.append(int(own.sum()))
            factors.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_words": np.diff(block.word_offsets), "n_removed": removed,
            "n_factors": factors, "kept": kept})

    return (look_up(write_blocks(docs), "held", ask, held_by_smaller).select("payload", "held")
            .mapInArrow(parse, "doc_id long, n_words long, n_removed long, n_factors long, kept string"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document repeats from earlier ones, with a digest of the words left."""
    parsed = parse_against_corpus(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return parsed.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) kept_sha256", "n_factors")
