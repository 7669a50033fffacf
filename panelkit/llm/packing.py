"""Pack tokenised documents into training sequences of a fixed size, with little padding.

Documents are cut only if they exceed a sequence. How the pieces share
sequences depends on nothing but how many there are of each length, and there
are no more lengths than tokens in a sequence. So the plan is made on that
small table of counts: around the longest remaining piece, a branch-and-bound
search completes the sequence, starting from the best-fit filling. A filling is
then repeated for as long as its lengths last. The pieces, numbered within their length, look up their places in
the plan.

Null and empty texts are pieces of one token, the end mark. Repeated rows are
packed each on their own.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelkit.llm.text import TextBlock, blocks
from panelkit.session import ensure_checkpoint_dir

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000


class TokenWords(TextBlock):
    """Texts in lower case, with ASCII letters and the marks beside them as separate words.

    The tokenizer treats such parts separately too, so there are far fewer
    distinct words to encode. An apostrophe stays with the letters after it,
    which may be a contraction, and nothing is cut off beside non-ASCII characters
    or the bar of special tokens.
    """

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts, lower=True)

    def cuts(self) -> np.ndarray:
        cut = super().cuts()
        kind = np.full(256, 2, np.uint8)
        kind[:0x80] = 0
        kind[0x61:0x7B] = 1
        kind[0x7C] = 2
        kinds = kind[self.data]
        cut[1:-1] |= ((kinds[1:] ^ kinds[:-1]) == 1) & (self.data[:-1] != 0x27)
        return cut


class WordTokens:
    """Token ids of words, remembered within a worker process.

    The tokenizer drops white space and never looks across it, so a text's ids
    are those of its words one after another.
    """

    _kept: dict[int, WordTokens] = {}

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.forget()

    @classmethod
    def of(cls, definition: str) -> WordTokens:
        key = zlib.crc32(definition.encode())
        if key not in cls._kept:
            cls._kept[key] = cls(definition)
        return cls._kept[key]

    def forget(self) -> None:
        self.words, self.start = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.size, self.ids = np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _encode_word(self, word: str) -> list[int]:
        """Ids of one word; plain letters skip the steps that would leave them as they are."""
        if word.isascii() and word.isalpha():
            return [token.id for token in self.model.tokenize(word)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words: np.ndarray, spelled: list[str]) -> None:
        encoded = [self._encode_word(word) for word in spelled]
        sizes = np.array([len(ids) for ids in encoded], np.int64)
        new = np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        every = np.concatenate([self.words, words])
        order = np.argsort(every)
        self.words = every[order]
        self.start = np.concatenate([self.start, starts])[order]
        self.size = np.concatenate([self.size, sizes.astype(np.int32)])[order]
        self.ids = np.concatenate([self.ids, new])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the block's texts, and where each text's ids start."""
        distinct, first, which = np.unique(block.word_hash, return_index=True, return_inverse=True)
        if len(self.words) > CACHED_WORDS:
            self.forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            data, at = block.data.tobytes(), first[new]
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(
                block.word_start[at].tolist(), block.word_end[at].tolist(), strict=True)])
        place = np.searchsorted(self.words, distinct)[which]
        size = self.size[place].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(self.start[place] - ends[:-1], size) + np.arange(ends[-1])
        return self.ids[source], ends[block.word_offsets]


def token_pieces(docs: DataFrame, definition: str, size: int, end_id: int) -> DataFrame:
    """One row per piece: document, number, start, length and checksum of its ids."""
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.of(shipped.value)
        for batch in blocks(batches):
            ids, offsets = tokens.encode(TokenWords(batch.column("text")))
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), size)):
                    part = own[start:start + size]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_filling(left: np.ndarray, room: int) -> list[int]:
    """Lengths, longest first, that fill ``room`` with the least waste, given how many of each are left.

    Best fit, the longest piece that still fits, gives the first incumbent. If it wastes room,
    branches take a number of pieces of one length each, from the longest length and the most
    pieces down, since a filling with smaller pieces in place of larger ones is dominated. The
    sums that shorter pieces can make give each branch an exact bound on its waste, so all but
    those that reach the least possible waste are pruned.
    """
    lengths = np.flatnonzero(left[:room + 1]).tolist()
    sums = [1]

    def wasted(total: int, i: int) -> int:
        """The least that stays free of ``total`` when only pieces of the ``i`` shortest lengths are used.

        Bit s of sums[i] tells whether they can add up to s; the list grows when asked.
        """
        i = min(i, bisect_right(lengths, total))
        while len(sums) <= i:
            length, reached, step = lengths[len(sums) - 1], sums[-1], 1
            count = min(int(left[length]), room // length)
            while count:
                step = min(step, count)
                reached |= (reached << (step * length)) & ((1 << (room + 1)) - 1)
                count, step = count - step, 2 * step
            sums.append(reached)
        return total + 1 - (sums[i] & ((1 << (total + 1)) - 1)).bit_length()

    def descend(bound: int | None) -> tuple[list[int], int]:
        """The first filling whose branches all keep to ``bound``, or best fit without one, and its waste."""
        filling, total, i = [], room, len(lengths)
        while (i := min(i, bisect_right(lengths, total)) - 1) >= 0:
            length = lengths[i]
            count = min(int(left[length]), total // length)
            while bound is not None and wasted(total - count * length, i) > bound:
                count -= 1
            filling += [length] * count
            total -= count * length
        return filling, total

    incumbent, waste = descend(None)
    if waste and (least := wasted(room, len(lengths))) < waste:
        incumbent, waste = descend(least)
    return incumbent


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Fillings and how often each is used, so that every piece is placed once."""
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        filling = [longest, *best_filling(left, size - longest)]
        left[longest] += 1
        lengths, needed = np.unique(filling, return_counts=True)
        times = int((left[lengths] // needed).min())
        left[lengths] -= times * needed
        plan.append((filling, times))
    return plan


def places(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """By length, rows of: first piece number, pieces per sequence, first sequence, offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for filling, times in plan:
        offset = 0
        for length in dict.fromkeys(filling):
            each = filling.count(length)
            runs.setdefault(length, []).append((used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + each * times
            offset += each * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in runs.items()}


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset``."""
    pieces = pieces.withColumn("part", F.spark_partition_id())
    counts = pieces.groupBy("length", "part").count().checkpoint()
    totals = {r["length"]: r["total"] for r in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    where = places(plan_sequences(totals, size))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("number", F.row_number().over(inside) - 1).join(starts, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("before")).drop("before", "part"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequence, offset = np.empty_like(number), np.empty_like(number)
            for value in np.unique(length):
                rows = np.flatnonzero(length == value)
                runs = where[int(value)]
                first, each, start, place = runs[np.searchsorted(runs[:, 0], number[rows], side="right") - 1].T
                step = number[rows] - first
                sequence[rows], offset[rows] = start + step // each, place + step % each * value
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")},
                "sequence_id": sequence, "offset": offset})

    return numbered.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` and place them in sequences of at most ``size`` tokens.

    The tokenizer is read from ``tokenizer_file``, or else from the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return pack(token_pieces(docs, definition, size, end_id).checkpoint(), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
