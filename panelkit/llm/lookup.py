"""Ask, for hashes of text stretches, what other parts of the corpus hold them.

Documents travel in blocks: compressed rows of about a megabyte of text, written
once. Each block asks about its distinct hashes, packed into one row per range
of hashes; the task of a range answers for all blocks; the answers return to
the block. A stretch that a third of all documents share is asked about once
per block, not once per document, and no document is sent along with a question.

Ranges are cut by size, so hashes must be spread evenly. With more ranges a row holds fewer
hashes, down to one, so there are never more rows than different hashes in the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import blocks
from panelkit.session import ensure_checkpoint_dir

RANGE_KEYS = 2_000_000
NO_ID = np.iinfo(np.int64).min
Question = tuple[np.ndarray, np.ndarray]


def squeeze(values: np.ndarray) -> bytes:
    """Compress 64-bit values by their bytes of equal weight, where the high ones agree."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def expand(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view(np.uint64).ravel()


def write_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` as stored rows of ``block`` and ``payload``, each in the order of ids."""
    ensure_checkpoint_dir(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in blocks(batches):
            sink = pa.BufferOutputStream()
            batch = batch.take(pc.array_sort_indices(batch.column("doc_id"), null_placement="at_start"))
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as writer:
                writer.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"block": [number], "payload": [sink.getvalue().to_pybytes()]})
            number += 1

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "block long, payload binary").checkpoint()


def documents_of(payload: pa.Scalar) -> pa.RecordBatch:
    with pa.ipc.open_stream(payload.as_buffer()) as reader:
        return reader.read_next_batch()


def answers_of(value: pa.Scalar | None) -> np.ndarray:
    """The answers to a block's question, in the order of its hashes."""
    parts = sorted((row["bucket"], row["found"]) for row in value.as_py() or ())
    return np.frombuffer(b"".join(pa.decompress(found[4:], int.from_bytes(found[:4], "little"), codec="zstd", asbytes=True)
                                  for _, found in parts), np.uint8)


def look_up(stored: DataFrame, name: str, ask: Callable[..., Question],
            answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], earlier: tuple[str, ...] = ()) -> DataFrame:
    """``stored`` with a column ``name`` of the answers to each block's question.

    ``ask`` gets a block's documents and its ``earlier`` answers and returns
    ascending hashes with a value for each. ``answer`` gets hashes, values and
    block numbers of many blocks and returns a small number for each hash.
    """
    conf = stored.sparkSession.conf
    size = stored.agg(F.sum(F.length("payload"))).first()[0] or 0
    buckets = max(int(conf.get("spark.sql.shuffle.partitions")), size // RANGE_KEYS)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, values = ask(documents_of(batch.column("payload")[row]),
                                   *(answers_of(batch.column(c)[row]) for c in earlier))
                if not len(keys):
                    continue
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                cuts = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(keys)]])
                spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
                yield pa.RecordBatch.from_pydict({
                    "bucket": bucket[cuts[:-1]].astype(np.int64), "block": [batch.column("block")[row].as_py()] * len(spans),
                    "count": [b - a for a, b in spans],
                    "keys": [squeeze(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans],
                    "values": [squeeze(values[a:b]) for a, b in spans]})

    def reply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        counts = [row["count"] for row in rows]
        keys = np.concatenate([np.cumsum(expand(row.pop("keys"), row["count"]), dtype=np.uint64) for row in rows])
        values = np.concatenate([expand(row.pop("values"), row["count"]) for row in rows])
        found = answer(keys, values, np.repeat([row["block"] for row in rows], counts)).astype(np.uint8)
        parts = np.split(found, np.cumsum(counts)[:-1])
        yield pa.RecordBatch.from_pydict({
            "block": [row["block"] for row in rows], "bucket": [row["bucket"] for row in rows],
            "found": [len(p).to_bytes(4, "little") + pa.compress(p.tobytes(), codec="zstd", asbytes=True) for p in parts]})

    asked = stored.mapInArrow(send, "bucket long, block long, count long, keys binary, values binary")
    answers = (asked.repartition(buckets, "bucket").mapInArrow(reply, "block long, bucket long, found binary")
               .groupBy("block").agg(F.collect_list(F.struct("bucket", "found")).alias(name)).checkpoint())
    return stored.join(answers, "block", "left")


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ascending distinct keys, the first place of each, the key of each place, and counts."""
    return np.unique(keys, return_index=True, return_inverse=True, return_counts=True)


def ids_of(batch: pa.RecordBatch) -> np.ndarray:
    """Document ids; a null one counts as smaller than any other."""
    return batch.column("doc_id").fill_null(NO_ID).to_numpy()


def held_by_smaller(keys: np.ndarray, ids: np.ndarray, _blocks: np.ndarray) -> np.ndarray:
    """Whether some block holds the key in a document with a smaller id."""
    ids = ids.view(np.int64)
    order = np.lexsort((ids, keys))
    keys, ranked = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    least = ranked[np.flatnonzero(new)][np.cumsum(new) - 1]
    found = np.empty(len(keys), bool)
    found[order] = least < ranked
    return found
