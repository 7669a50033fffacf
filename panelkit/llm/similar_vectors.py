"""Groups of vectors that point almost the same way, found by descending a neighbour graph.

The vectors are sorted along a few random directions, and those that stand together become
each other's first neighbours. Every round then compares the neighbours of a vector with each
other, since they are likely to be close, and keeps the best of old and new. A list whose
nearest entries are all links is saturated: it is enlarged by its farthest links, which lead
out of a dense group. The graph works on vectors rounded to a byte a component.

Links of the graph join vectors into groups. Inside a group all pairs are compared in double
precision, in cells of bounded size, so each vector's links are counted in full. An audit
compares a drawn set of vectors with all others; as long as too few of their links were found,
the graph gets more directions, longer lists and another round.

Equal vectors are one node, however many there are. Shorter vectors count as ending in zeros.
A vector that is null or zero or holds null or non-finite components has no links. Rows
without an id are listed, link like others, and never name a group that has ids. Rows that repeat
an id count one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.near_duplicates import components, roots_of
from panelkit.session import ensure_checkpoint_dir

THRESHOLD, RECALL = 0.9, 0.98
#: Neighbours in a list, directions sorted by at first, and vectors that are compared in one go.
NEIGHBOURS, DIRECTIONS, TOGETHER = 8, 3, 512
#: Neighbours of a vector that meet in one round; more are dealt into several meetings.
MEETING = 64
#: Vectors that the audit compares with all others.
AUDITED = 1000
#: Closeness is the cosine in steps of 0.0001. Rounded vectors are off by less than SLACK of them.
STEPS, SLACK = 10_000, 200
NEAR = "array<struct<closeness:int,node:long>>"
Batches = Iterable[pa.RecordBatch]


def unit_rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors scaled to length 1, one a row."""
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def from_bytes(rounded: pa.Array, width: int) -> np.ndarray:
    """Vectors of one byte a component, scaled to length 1."""
    rows = np.frombuffer(b"".join(rounded.to_pylist()), np.int8).reshape(-1, width).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def lists(values: np.ndarray, sizes: np.ndarray, nodes: np.ndarray) -> pa.ListArray:
    """Lists of closeness and node, ``sizes`` long."""
    entries = pa.StructArray.from_arrays([pa.array(values, pa.int32()), pa.array(nodes, pa.int64())], ["closeness", "node"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), entries)


def nearest(node: np.ndarray, rows: np.ndarray, neighbours: int, link: int, floor: np.ndarray | None = None) -> tuple:
    """For each of some vectors the nearest others among them, and the farthest links if all those are links.

    Only those above ``floor`` count, if it's given. Returns closeness, number and node of the entries.
    """
    close = np.rint(rows @ rows.T * STEPS).astype(np.int32)
    close[node[:, None] == node] = -2 * STEPS
    count = min(neighbours, len(node) - 1)
    if count < 1:
        return np.zeros(0, np.int32), np.zeros(len(node), np.int64), np.zeros(0, np.int64)
    best = np.argpartition(-close, count - 1, axis=1)[:, :count]
    chosen = np.zeros(close.shape, bool)
    np.put_along_axis(chosen, best, True, axis=1)
    full = np.flatnonzero(np.take_along_axis(close, best, axis=1).min(axis=1) >= link)
    far = np.argpartition(np.where(close[full] >= link, close[full], 2 * STEPS), count - 1, axis=1)[:, :count]
    chosen[full[:, None], far] = True
    chosen &= close > (-STEPS - 1 if floor is None else np.minimum(floor, link)[:, None])
    return close[chosen], chosen.sum(axis=1), np.broadcast_to(node, close.shape)[chosen]


def first_neighbours(nodes: DataFrame, width: int, directions: range, neighbours: int, link: int) -> DataFrame:
    """``node`` and ``near`` once for each of the sorted orders."""
    def place(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = from_bytes(batch.column("rounded"), width)
            for turn in directions:
                sides = rows @ np.random.default_rng(turn).normal(size=(width, 62)).astype(np.float32) > 0
                yield pa.RecordBatch.from_pydict({
                    "turn": np.full(len(rows), turn, np.int32), "side": sides @ (1 << np.arange(62, dtype=np.int64)),
                    "node": batch.column("node"), "rounded": batch.column("rounded")})

    def compare(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, rows = batch.column("node").to_numpy(), from_bytes(batch.column("rounded"), width)
            for own in np.array_split(np.arange(len(node)), -(-len(node) // TOGETHER)) if len(node) else ():
                close, sizes, others = nearest(node[own], rows[own], neighbours, link)
                yield pa.RecordBatch.from_pydict({"node": node[own], "near": lists(close, sizes, others)})

    order = ("turn", "side", "node")
    return (nodes.select("node", "rounded").mapInArrow(place, "turn int, side long, node long, rounded binary")
            .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, f"node long, near {NEAR}"))


def merged(found: DataFrame, neighbours: int, link: int) -> DataFrame:
    """One list for each node from all that were found for it."""
    return (found.groupBy("node").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))), asc=False).alias("all"))
            .selectExpr("node", "all", f"filter(all, x -> x.closeness >= {link}) AS links")
            .selectExpr("node", f"""array_distinct(concat(slice(all, 1, {neighbours}),
                IF(size(links) > {neighbours}, slice(reverse(links), 1, {neighbours}), slice(links, 1, 0)))) AS near""").checkpoint())


def descended(graph: DataFrame, nodes: DataFrame, width: int, neighbours: int, link: int) -> DataFrame:
    """The graph after the neighbours of each node, in either direction, have been compared with each other."""
    edges = graph.select("node", F.explode("near.node").alias("other"))
    members = edges.union(edges.select("other", "node")).toDF("centre", "node").distinct().checkpoint()
    meetings = members.groupBy("centre").agg(F.ceil(F.count("*") / MEETING).alias("meetings")).where("meetings > 0")
    known = graph.select("node", F.expr(f"IF(size(near) < {neighbours}, -{STEPS}, near[{neighbours - 1}].closeness)").alias("floor"))
    groups = (members.join(meetings, "centre").withColumn("meeting", F.expr("pmod(xxhash64(node, centre), meetings)"))
              .join(nodes.select("node", "rounded").join(known, "node"), "node").groupBy("centre", "meeting")
              .agg(F.collect_list(F.struct("node", "floor", "rounded")).alias("members")).where("size(members) > 1").select("members"))

    def compare(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            node, floor, rounded = members.flatten().flatten()
            node, floor, rows = node.to_numpy(), floor.to_numpy(), from_bytes(rounded, width)
            ends = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())]).tolist()
            found = [nearest(node[a:b], rows[a:b], neighbours, link, floor[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            if found:
                close, sizes, others = map(np.concatenate, zip(*found, strict=True))
                better = pa.RecordBatch.from_pydict({"node": node, "near": lists(close, sizes, others)})
                yield better.filter(pa.array(sizes > 0))

    return merged(graph.union(groups.mapInArrow(compare, f"node long, near {NEAR}")), neighbours, link)


def in_cells(rows: DataFrame) -> DataFrame:
    """``rows`` once for each part of their group that theirs has to meet.

    A group of ``parts`` parts becomes cells, each of two parts or one with itself,
    so that every pair of the group meets in a cell and no cell is large.
    """
    return (rows.withColumn("part", F.expr("cast(pmod(node, parts) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, cast(parts as int) - 1)")))
            .withColumn("a", F.least("part", "other")).withColumn("b", F.greatest("part", "other")).drop("other", "parts"))


def counted_links(graph: DataFrame, nodes: DataFrame, width: int, threshold: float, link: int) -> DataFrame:
    """Per node with links and cell of its group: a node it's linked to, and how many rows its links lead to."""
    likely = graph.select(F.col("node").alias("a"), F.explode("near").alias("near")).where(F.col("near.closeness") >= link)
    groups = components(likely.select("a", F.col("near.node").alias("b"))).checkpoint()
    parts = groups.groupBy("root").agg(F.ceil(F.count("*") / TOGETHER).alias("parts"))
    cells = (in_cells(groups.join(parts, "root").join(nodes.select("node", "copies", "vector"), "node"))
             .groupBy("root", "a", "b").agg(F.collect_list(F.struct("node", "part", "copies", "vector")).alias("members")))

    def compare(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            node, part, copies, vectors = members.flatten().flatten()
            node, part, copies, rows = node.to_numpy(), part.to_numpy(), copies.to_numpy(), unit_rows(vectors, width)
            ends = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())]).tolist()
            for start, end, a, b in zip(ends[:-1], ends[1:], *(batch.column(c).to_pylist() for c in "ab"), strict=True):
                x, y = (np.flatnonzero(part[start:end] == p) + start for p in (a, b))
                linked = rows[x] @ rows[y].T >= threshold
                linked &= node[x][:, None] != node[y]
                count = np.zeros(end - start, np.int64)
                count[x - start] = linked @ copies[y]
                count[y - start] = copies[x] @ linked
                i, j = np.nonzero(linked)
                root, some = roots_of(end - start, x[i] - start, y[j] - start), np.flatnonzero(count)
                yield pa.RecordBatch.from_pydict({"a": node[start + some], "b": node[start + root[some]], "linked": count[some]})

    return cells.select("a", "b", "members").mapInArrow(compare, "a long, b long, linked long").checkpoint()


def missing_links(links: DataFrame, nodes: DataFrame, width: int, threshold: float, audited: int) -> float:
    """Which share of their links the audited vectors lack on average; 0 if none has any."""
    drawn = nodes.orderBy("node").limit(audited).select("node", "vector").toArrow()
    names, wanted = drawn.column("node").to_numpy(), unit_rows(drawn.column("vector").combine_chunks(), width)

    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(names), np.int64)
        for batch in batches:
            close = unit_rows(batch.column("vector"), width) @ wanted.T >= threshold
            close &= batch.column("node").to_numpy()[:, None] != names
            total += batch.column("copies").to_numpy() @ close
        yield pa.RecordBatch.from_pydict({"node": names, "there": total}).filter(pa.array(total > 0))

    there = nodes.select("node", "vector", "copies").mapInArrow(count, "node long, there long").groupBy("node").agg(F.sum("there").alias("there"))
    found = links.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    return there.join(found, "node", "left").agg(F.avg(1 - F.coalesce("linked", F.lit(0)) / F.col("there"))).first()[0] or 0.0


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, neighbours: int = NEIGHBOURS,
                    directions: int = DIRECTIONS, audited: int = AUDITED) -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose cosine with this one is ``threshold`` or more,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the rows that have it.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = ("coalesce(forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x != 0), false)")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    distinct = (rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                .select(F.xxhash64("vector").alias("node"), "vector", "first_id", "copies"))
    width = rows.where(usable).agg(F.max(F.size("vector"))).first()[0] or 1
    schema = T.StructType([*distinct.schema, T.StructField("rounded", T.BinaryType())])
    nodes, links, graph = distinct.mapInArrow(rounded_rows(width), schema).checkpoint(), None, None
    link, done = int(threshold * STEPS) - SLACK, 0
    while links is None or missing_links(links, nodes, width, threshold, audited) > 1 - recall:
        found = first_neighbours(nodes, width, range(done, done + directions), neighbours, link)
        graph = merged(found if graph is None else graph.union(found), neighbours, link)
        graph = descended(graph, nodes, width, neighbours, link)
        links = counted_links(graph, nodes, width, threshold, link)
        done, neighbours = done + directions, 2 * neighbours

    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    placed = (nodes.select("node", "vector", "first_id", "copies").join(linked, "node", "left").join(components(links), "node", "left")
              .withColumn("root", F.coalesce("root", "node")).checkpoint())
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = placed.join(names, "root").select("vector", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.join(known, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def rounded_rows(width: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Adds each vector rounded to a byte a component."""
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch.column("vector"), width)
            small = np.rint(rows * (127 / np.abs(rows).max(axis=1, keepdims=True))).astype(np.int8)
            yield batch.append_column("rounded", pa.array([r.tobytes() for r in small], pa.binary()))

    return run


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group and the number of links of every vector."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
