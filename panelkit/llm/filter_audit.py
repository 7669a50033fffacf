"""How text filters overlap: what each removes in every order they can be applied.

Five filters judge a text: it is short (A), repeats few words (B), shouts (C), holds
markup signs (D), or copies the text of a smaller id (E). One pass notes the filters
that each document fails as a set of bits. All else is sums over the few sets that
occur in a part of the corpus, so no order is ever applied to documents.

Copies are found in compressed tries of whole texts. Every task keeps a trie of what it
has read, so that of many copies of a text few leave the task. The rest is dealt by ranges
of texts that begin alike, with boundaries as long as the texts need, and a trie for each
range keeps the smallest id at the end of each text.

Null texts are empty ones; null sources are the part ''. A document without an id is no
copy and has none. Rows that repeat an id are counted one by one and aren't copies of each
other. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import ensure_checkpoint_dir

FILTERS = "ABCDE"
SHORT, VARIED, SHOUTED, MARKS, COPY = (1 << k for k in range(5))
CAPITALS, SIGNS = bytes(range(0x41, 0x5B)), re.compile(rb"[#$%&*|]")
#: Bytes of text in a range, and of the texts that a task remembers. Beyond so many ranges they get larger instead.
RANGE_BYTES, MEMORY_BYTES, MOST_RANGES = 16 << 20, 32 << 20, 200_000
#: Texts drawn for each range to place the boundaries. They decide how even the ranges are, nothing else.
DRAWN = 32


class Node:
    """The texts that go on with ``label``; ``entry`` belongs to the one that ends here."""

    __slots__ = ("label", "below", "entry")

    def __init__(self, label: bytes) -> None:
        self.label, self.below, self.entry = label, {}, None


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class TextTrie:
    """Whole texts in a trie whose edges carry all that lies between two branches."""

    def __init__(self) -> None:
        self.root, self.size = Node(b""), 0

    def end_of(self, text: bytes) -> Node:
        """The node where ``text`` ends, made if it is new."""
        node, at = self.root, 0
        while at < len(text):
            after = node.below.get(text[at])
            if after is None:
                after = node.below[text[at]] = Node(text[at:])
                self.size += len(after.label) + 200
            elif not text.startswith(after.label, at):
                cut = shared_length(after.label, text[at:at + len(after.label)])
                branch = Node(after.label[:cut])
                after.label = after.label[cut:]
                branch.below[after.label[0]] = after
                after = node.below[text[at]] = branch
            node, at = after, at + len(after.label)
        return node

    def entries(self) -> Iterator[tuple[bytes, object]]:
        """Each text that has an entry, with it."""
        open_ = [(b"", self.root)]
        while open_:
            head, node = open_.pop()
            text = head + node.label
            if node.entry is not None:
                yield text, node.entry
            open_.extend((text, after) for after in node.below.values())


def boundaries(texts: DataFrame, ranges: int, rows: int) -> list[bytes]:
    """Prefixes that cut the texts into even ranges, each as short as tells its neighbours apart."""
    drawn = (texts.sample(min(1.0, DRAWN * ranges / max(rows, 1)), seed=11).select("data").distinct().checkpoint())
    heads, depth, open_ = [], 32, drawn
    while True:
        head = F.substring("data", 1, depth)
        found = open_.groupBy(head.alias("head")).agg(F.count("*").alias("n"), F.max(F.length("data")).alias("longest")).collect()
        crowded = [r.head for r in found if r.n > DRAWN / 4 and r.longest > depth]
        heads += [bytes(r.head) for r in found if r.head not in crowded for _ in range(r.n)]
        if not crowded:
            break
        open_, depth = open_.where(head.isin(crowded)), depth * 8
    heads.sort()
    places = sorted({len(heads) * k // ranges for k in range(1, ranges)} - {0})
    return sorted({heads[k][:shared_length(heads[k - 1], heads[k]) + 1] for k in places if heads[k - 1] != heads[k]})


def own_failures(data: bytes, n_chars: int) -> int:
    """The filters that a text fails by itself."""
    words = data.split()
    failed = SHORT * (len(words) < 200) + VARIED * (100 * len(set(words)) < 50 * len(words))
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return failed + SHOUTED * (100 * capitals > 2 * n_chars) + MARKS * (SIGNS.search(data) is not None)


def failed_filters(docs: DataFrame, range_bytes: int = RANGE_BYTES, memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``part`` and ``failed``, the filters that it fails as bits."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "part", F.length("text").alias("n_chars"), F.col("text").cast("binary").alias("data"))
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.length("data")), F.lit(0))).first()
    ranges = max(docs.sparkSession.sparkContext.defaultParallelism, min(MOST_RANGES, -(-size // range_bytes)))
    cuts = boundaries(texts, ranges, rows)
    fields = ("doc_id", "part", "failed", "place", "data")

    def examine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bits of each row; ``data`` only where the text may be the first of its kind."""
        seen = TextTrie()
        for batch in batches:
            found = []
            for doc_id, part, n_chars, data in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                failed = own_failures(data, n_chars)
                if doc_id is None:
                    found.append((doc_id, part, failed, n_chars % ranges, None))
                    continue
                end = seen.end_of(data)
                if end.entry is not None and end.entry[0] < doc_id:
                    end.entry = end.entry[0], True
                    found.append((doc_id, part, failed | COPY, doc_id % ranges, None))
                else:
                    end.entry = doc_id, end.entry is not None
                    found.append((doc_id, part, failed, bisect_right(cuts, data), data))
                if seen.size > memory_bytes:
                    common, seen = seen, TextTrie()
                    for text, entry in common.entries():
                        if entry[1] and seen.size + len(text) < memory_bytes // 2:
                            seen.end_of(text).entry = entry
            yield pa.RecordBatch.from_pydict(dict(zip(fields, zip(*found), strict=True)), schema) if found else empty

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only the smallest id of each text in a range isn't a copy."""
        first = TextTrie()
        for batch in batches:
            found = []
            for doc_id, part, failed, data in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2, 4)), strict=True):
                row = doc_id, part, failed
                if data is None:
                    found.append(row)
                    continue
                end = first.end_of(data)
                if end.entry is None or doc_id < end.entry[0][0]:
                    found += [(*r[:2], r[2] | COPY) for r in end.entry or ()]
                    end.entry = [row]
                elif doc_id == end.entry[0][0]:
                    end.entry.append(row)
                else:
                    found.append((doc_id, part, failed | COPY))
            yield from packed(found)
        yield from packed([row for _, kept in first.entries() for row in kept])

    def packed(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        if found:
            yield pa.RecordBatch.from_pydict(dict(zip(fields, zip(*found), strict=False)), settled)

    settled = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("failed", pa.int32())])
    schema = pa.schema([*settled, ("place", pa.int32()), ("data", pa.binary())])
    empty = pa.RecordBatch.from_pylist([], schema)
    return (texts.mapInArrow(examine, "doc_id long, part string, failed int, place int, data binary")
            .repartitionById(ranges, F.col("place")).mapInArrow(settle, "doc_id long, part string, failed int"))


def filter_interactions(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, by part.

    ``failures`` has ``doc_id``, ``part`` and ``failed``; ``labels`` marks documents as
    good (``quality`` 1) or toxic (``toxic`` 1). ``shapley`` counts what the filter
    removes over all orders: a document that fails k filters is removed by each of them
    in one of k orders.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    sets = (failures.join(marks, "doc_id", "left").groupBy("part", "failed")
            .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))

    steps: dict[tuple[int, int], list[tuple[str, int]]] = {}
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[k] for k in order)
        for step, k in enumerate(order):
            steps.setdefault((1 << k, sum(1 << j for j in order[:step])), []).append((name, step + 1))
    cases = "array({})".format(", ".join(f"struct({own} AS own, {before} AS before)" for own, before in steps))
    places = F.create_map(*(x for (own, before), at in steps.items() for x in (
        F.lit(own * 100 + before), F.expr("array({})".format(", ".join(
            f"struct('{name}' AS filter_order, {step} AS step)" for name, step in at))))))

    here = "failed & own != 0 AND failed & before = 0"
    sums = {
        "kept": "IF(failed & (own | before) = 0, n, 0)", "removed": f"IF({here}, n, 0)",
        "redundant": "IF(failed & own != 0 AND failed & before != 0, n, 0)", "unique_fails": "IF(failed = own, n, 0)",
        "good_lost": f"IF({here}, good, 0)", "toxic_lost": f"IF({here}, toxic, 0)",
        "shapley": f"IF(failed & own != 0, n * {factorial(len(FILTERS))} div bit_count(failed), 0)"}
    by_case = (sets.select("*", F.expr(f"inline({cases})")).groupBy("part", "own", "before")
               .agg(*(F.sum(F.expr(rule)).cast("long").alias(name) for name, rule in sums.items())))
    return (by_case.select("*", F.inline(F.element_at(places, F.expr("own * 100 + before"))))
            .select("part", "filter_order", "step", *sums))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, by source."""
    return filter_interactions(failed_filters(spark.read.parquet(f"{data_dir}/documents.parquet")),
                               spark.read.parquet(f"{data_dir}/labels.parquet"))
