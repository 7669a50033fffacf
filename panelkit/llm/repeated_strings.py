"""Remove long byte strings that occur more than once in a corpus.

The longest previous factor of a position is the longest string from there that
also starts earlier. Only whether it reaches the minimum length matters here,
so suffixes are put in order no deeper than that: those that agree to this depth
stand together, by position, and the neighbours before and after a suffix in
its run are the previous and next matches. Suffixes are ordered by a hash of
their first bytes, which keeps equal ones together and spreads the runs evenly.

Few positions need it. Every window of the minimum length has a seed, the
short string in it with the least hash, and equal windows have equal seeds.
Blocks first ask which seeds occur elsewhere, with a hash of all text whose
windows share the seed. A seed found nowhere else settles its windows as unique,
and text found elsewhere as repeated. Only the windows of the others, mostly at the
edges of copied passages, are put in suffix order, with one copy of each text
that they may match.

Null and empty texts lose nothing. Repeated rows are copies of each other.
Matches never cross documents. Strings are judged on the texts as they came.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.lookup import answers_of, distinct, documents_of, ids_of, look_up, write_blocks
from panelkit.llm.text import TextBlock, covered, mix

SEED_BYTES = 64
#: States of a group of windows: found nowhere else; repeated as a whole; repeated as a
#: whole, and the one that shows its windows to others; to be judged window by window.
UNIQUE, SAME, SHOWN, MIXED = 0, 1, 2, 3


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class Windows:
    """The windows of ``length`` bytes in a block, in groups that share a seed."""

    def __init__(self, batch: pa.RecordBatch, length: int) -> None:
        self.block = block = TextBlock(batch.column("text"))
        self.length, size = length, len(block.data)
        self.first = self.last = np.zeros(0, np.int64)
        self.seed = self.text = np.zeros(0, np.uint64)
        seed_bytes = min(SEED_BYTES, length)
        if size < length:
            return
        hashes = block.hashes.windows(seed_bytes)
        least = sliding_min(hashes, length - seed_bytes + 1)
        inside = covered(block.offsets[:-1], np.maximum(block.offsets[1:] - length + 1, block.offsets[:-1]), len(least))
        new = inside.copy()
        new[1:] &= (least[1:] != least[:-1]) | (hashes[:len(least) - 1] == least[:-1]) | ~inside[:-1]
        starts = block.offsets[:-1]
        starts = starts[starts < len(least)]
        new[starts] = inside[starts]
        self.first = np.flatnonzero(new)
        ends = inside.copy()
        ends[:-1] &= new[1:] | ~inside[1:]
        self.last = np.flatnonzero(ends)
        # Least hashes are all small; mixed again, they spread over the ranges of hashes.
        self.seed = mix(least[self.first])
        self.text = block.hashes.of(self.first, self.last + length)

    def starts(self, groups: np.ndarray) -> np.ndarray:
        """Where the windows of the chosen groups start."""
        count = (self.last - self.first + 1)[groups]
        ends = np.cumsum(count)
        return np.repeat(self.first[groups] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def compare_seeds(seeds: np.ndarray, texts: np.ndarray, _blocks: np.ndarray) -> np.ndarray:
    """The state of each group, given the seeds and texts of the groups of many blocks.

    Of groups with equal texts, only one has to show its windows to the others
    with the same seed.
    """
    order = np.lexsort((texts, seeds))
    seed, text = seeds[order], texts[order]
    new_seed = np.append(True, seed[1:] != seed[:-1])
    new_text = new_seed | np.append(True, text[1:] != text[:-1])

    def totals(new: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.flatnonzero(new))[np.cumsum(new) - 1]

    alike, variants = totals(new_text, np.ones(len(seed), int)), totals(new_seed, new_text.astype(int))
    state = np.where(alike > 1, np.where(new_text & (variants > 1), SHOWN, SAME), np.where(variants > 1, MIXED, UNIQUE))
    found = np.empty(len(seeds), np.uint8)
    found[order] = state
    return found


def neighbours(order_keys: np.ndarray, places: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """For suffixes of many blocks: 1 if an equal one comes before, plus 2 if one comes after."""
    order = np.lexsort((blocks, places.view(np.int64), order_keys))
    equal = (order_keys[order][1:] == order_keys[order][:-1]).astype(np.uint8)
    found = np.zeros(len(order), np.uint8)
    found[order[1:]] += equal
    found[order[:-1]] += equal << 1
    return found


def remove_repeated_strings(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Per row of ``docs``: its bytes, those removed, the number of removed runs, and the bytes kept.

    With ``keep_first`` the first occurrence stays, by document id and position;
    otherwise every occurrence of a repeated string goes.
    """
    def pairs(windows: Windows):
        """Groups by seed and text; a seed may come with several texts."""
        order = np.lexsort((windows.text, windows.seed))
        seed, text = windows.seed[order], windows.text[order]
        new = np.ones(len(order), bool)
        new[1:] = (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        return seed[new], text[new], which

    def ask_seeds(batch: pa.RecordBatch):
        seed, text, _ = pairs(Windows(batch, length))
        return seed, text

    def state_of(windows: Windows, answers: np.ndarray) -> np.ndarray:
        _, _, which = pairs(windows)
        state = answers[which]
        again = np.bincount(which, minlength=1)[which] > 1
        state = np.where(again & (state == UNIQUE), SAME, np.where(again & (state == MIXED), SHOWN, state))
        return np.where(state == UNIQUE, UNIQUE, MIXED) if keep_first else state

    def ask_windows(batch: pa.RecordBatch, answers: np.ndarray):
        windows = Windows(batch, length)
        at = windows.starts(np.flatnonzero(state_of(windows, answers) >= SHOWN))
        keys, first, _, _ = distinct(windows.block.hashes.of(at, at + length))
        owner = np.searchsorted(windows.block.offsets, at[first], side="right") - 1
        return keys, ids_of(batch)[owner].view(np.uint64)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for payload, seeds, found in zip(*(rows.column(c) for c in ("payload", "seeds", "found")), strict=True):
                batch = documents_of(payload)
                windows = Windows(batch, length)
                state = state_of(windows, answers_of(seeds))
                at = windows.starts(np.flatnonzero(state >= SHOWN))
                _, first, which, count = distinct(windows.block.hashes.of(at, at + length))
                answer = answers_of(found)[which]
                again = ((answer & 1) > 0) | (np.arange(len(at)) != first[which]) if keep_first else (answer > 0) | (count[which] > 1)
                starts = np.concatenate([at[again], windows.starts(np.flatnonzero((state == SAME) | (state == SHOWN)))])
                yield report(batch, windows.block, covered(starts, starts + length, len(windows.block.data)))

    def report(batch: pa.RecordBatch, block: TextBlock, gone: np.ndarray) -> pa.RecordBatch:
        offsets = block.offsets.tolist()
        kept, removed, runs = [], [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = gone[a:b]
            kept.append(block.data[a:b][~own].tobytes())
            removed.append(int(own.sum()))
            runs.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_bytes": np.diff(block.offsets), "n_removed": removed, "n_spans": runs,
            "kept": pa.array(kept, pa.binary())})

    stored = write_blocks(docs)
    seeded = look_up(stored, "seeds", ask_seeds, compare_seeds)
    return (look_up(seeded, "found", ask_windows, neighbours, earlier=("seeds",)).select("payload", "seeds", "found")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur twice anywhere."""
    left = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"), keep_first=False)
    return left.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) kept_sha256")
