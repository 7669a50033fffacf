"""Group documents that say nearly the same, by an exact join on word runs.

Two texts are near copies if their sets of five-word runs have a Jaccard
similarity of at least 0.8. Texts with equal sets are one node, however many
copies there are. A forest of prefix tries finds the candidates: each tree
files a node under a row of MinHash values, and nodes that share the first few
of them meet. The shared prefix is shortened until the trees together reach the
wanted recall at the threshold. Nodes that candidates connect form a group. In a
large group each node is compared with the group's typical text first: two nodes
that are close enough to it are linked for certain, and such links are counted
without looking at pairs. Only the other pairs are compared run by run, in small
cells that return one link and the number of links for each node. Links join nodes
into classes.

A text of one to four words is a single run. Texts without words, null ones
included, resemble nothing and are classes of their own. Repeated rows count as
copies. A class is named after its smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.text import WORD_BASE, RunningHash, TextBlock, blocks, mix
from panelkit.operators.joins import join_summary
from panelkit.session import ensure_checkpoint_dir

WIDTH, THRESHOLD, RECALL, TREES, DEPTH = 5, 0.8, 0.99, 20, 12
#: Bits of a 128-bit sketch in which candidates may differ. At the threshold 13 differ
#: on average; more than 30 differ for about one pair in two million.
SKETCH_BITS, SKETCH_LIMIT = 128, 30
#: Large groups are compared part by part. A part has about so many sketches, or so many
#: nodes with so many word runs.
PART_SKETCHES, PART_NODES, PART_RUNS = 512, 128, 1_000_000
#: So many members, about, tell what is typical of a large group.
DRAWN = 64
SKETCH = np.random.default_rng(3).integers(1, 2**63, (DEPTH * TREES + SKETCH_BITS), dtype=np.uint64) | np.uint64(1)


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which the trees find a pair at the threshold often enough."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_runs(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of all texts, and where each text's runs start."""
    first, key = block.windows(width)
    size = np.diff(block.word_offsets)
    counts = np.where(size >= width, size - width + 1, (size > 0).astype(int))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    keys = np.empty(offsets[-1], np.uint64)
    short = np.flatnonzero((size > 0) & (size < width))
    place = np.ones(len(keys), bool)
    place[offsets[short]] = False
    keys[place] = key
    for d in short:
        words = block.word_hash[block.word_offsets[d]:block.word_offsets[d + 1]]
        keys[offsets[d]] = RunningHash(words, WORD_BASE).of(np.array([0]), np.array([len(words)]))[0]
    return keys, offsets


def signatures(docs: DataFrame, width: int, prefix: int) -> DataFrame:
    """Per row with words: its key, a hash and the size of its set, sketch and trie prefixes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            keys, offsets = shingle_runs(TextBlock(batch.column("text")), width)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            order = np.lexsort((keys, doc))
            keys, doc = keys[order], doc[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
            keys, size = keys[new], np.bincount(doc[new], minlength=batch.num_rows)
            some = np.flatnonzero(size)
            starts = (np.cumsum(size) - size)[some]
            least = lambda k: np.minimum.reduceat(keys * SKETCH[k], starts) if len(some) else np.zeros(0, np.uint64)
            nodes = mix(np.add.reduceat(mix(keys), starts)) if len(some) else np.zeros(0, np.uint64)
            labels = np.empty((len(some), TREES), np.uint64)
            for tree in range(TREES):
                label = np.full(len(some), tree, np.uint64)
                for k in range(prefix):
                    label = mix(label ^ least(tree * DEPTH + k))
                labels[:, tree] = label
            bits = np.zeros((2, len(some)), np.uint64)
            for k in range(SKETCH_BITS):
                bits[k % 2] |= (mix(least(TREES * DEPTH + k)) & np.uint64(1)) << np.uint64(k // 2)
            signed = lambda values: pa.array(values.view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").take(pa.array(some)), "node": signed(nodes),
                "size": size[some], "low": signed(bits[0]), "high": signed(bits[1]),
                "labels": pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * TREES),
                                                   signed(labels.ravel()))})

    return docs.select("key", "text").mapInArrow(
        run, "key long, node long, size long, low long, high long, labels array<long>")


def in_cells(rows: DataFrame, group: str, capacity: int) -> DataFrame:
    """``rows`` once for each part of their group that theirs has to meet.

    Every row that isn't ``settled`` meets all others of its group; settled ones don't meet each other.
    A cell is made of two parts, or one with itself, and a part has a ``weight`` of about ``capacity``.
    """
    parts = rows.groupBy(group).agg(*(
        F.ceil(F.coalesce(F.sum(F.when(which, F.col("weight"))), F.lit(0)) / capacity).cast("int").alias(name)
        for name, which in (("old", F.col("settled")), ("new", ~F.col("settled"))))).where("new > 0")
    return (rows.join(parts, group)
            .withColumn("part", F.expr("cast(if(settled, pmod(node, greatest(old, 1)), old + pmod(node, new)) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(if(settled, old, 0), old + new - 1)")))
            .withColumn("a", F.least("part", "other")).withColumn("b", F.greatest("part", "other"))
            .drop("other", "old", "new", "settled", "weight"))


def roots_of(count: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest of ``count`` members that each can reach over the links from x to y."""
    root = np.arange(count)
    while True:
        least, after = np.minimum(root[x], root[y]), root.copy()
        np.minimum.at(after, x, least)
        np.minimum.at(after, y, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def candidates(nodes: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all nodes which share a prefix in some tree and can reach the threshold.

    Nodes that share a prefix are first compared with one of them. Those that it can be linked to are
    connected by that, so only the rest is compared with all. These pairs stay in their cell; it
    returns one link for each node that has a partner.
    """
    filed = nodes.select(F.explode("labels").alias("label"), "node", "size", "low", "high")
    shared = (filed.groupBy("label").agg(F.count("*").alias("count"), F.min(F.struct("node", "size", "low", "high")).alias("first"))
              .where("count > 1").drop("count"))
    near = F.expr(f"""bit_count(low ^ first.low) + bit_count(high ^ first.high) <= {SKETCH_LIMIT}
        AND least(size, first.size) >= {threshold}D * greatest(size, first.size)""")
    met = filed.join(shared, "label").select("label", "node", "size", "low", "high", F.col("first.node").alias("first"),
                                             near.alias("settled"), F.lit(1).alias("weight")).checkpoint()
    cells = (in_cells(met.drop("first"), "label", PART_SKETCHES).repartition("label", "a", "b").groupBy("label", "a", "b")
             .agg(F.sort_array(F.collect_list(F.struct("node", "part", "size", "low", "high"))).alias("members")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            node, part, size, low, high = (c.to_numpy() for c in members.flatten().flatten())
            low, high = low.view(np.uint64), high.view(np.uint64)
            ends = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())]).tolist()
            links = []
            for start, end, a, b in zip(ends[:-1], ends[1:], *(batch.column(c).to_pylist() for c in "ab"), strict=True):
                x, y = (np.flatnonzero(part[start:end] == p) + start for p in (a, b))
                differ = np.bitwise_count(low[x][:, None] ^ low[y]) + np.bitwise_count(high[x][:, None] ^ high[y])
                near = differ <= SKETCH_LIMIT
                near &= np.minimum(size[x][:, None], size[y]) >= threshold * np.maximum(size[x][:, None], size[y])
                i, j = np.nonzero(near)
                root = roots_of(end - start, x[i] - start, y[j] - start)
                linked = np.flatnonzero(root != np.arange(end - start))
                links.append(np.stack([node[start + linked], node[start + root[linked]]]))
            a, b = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    direct = met.where("settled AND node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    return direct.union(cells.select("a", "b", "members").mapInArrow(run, "a long, b long")).distinct().checkpoint()


def distances(members: DataFrame, large: DataFrame, threshold: float) -> DataFrame:
    """How far each member of a large group is from the group's typical text: ``off``, and the group's ``room``.

    The typical text has the runs that most of some drawn members hold. If a set lacks d of its r runs
    and has a others, its distance is d + threshold * a. Two sets share at least the typical runs that
    neither lacks, so they reach the threshold for certain if their distances add up to no more than
    (1 - threshold) * r. Which members were drawn only decides how many pairs that settles.
    """
    def typical(group: pa.Table) -> pa.Table:
        runs, held = np.unique(np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in group.column("runs")]), return_counts=True)
        return pa.table({"root": group.column("root")[:1], "typical": pa.array([runs[2 * held > group.num_rows].tobytes()], pa.binary())})

    def measure(part: pa.Table, shared: pa.Table) -> pa.Table:
        runs = np.frombuffer(shared.column("typical")[0].as_buffer(), np.uint64) if shared.num_rows else np.zeros(0, np.uint64)
        off = []
        for value in part.column("runs"):
            own = np.frombuffer(value.as_buffer(), np.uint64)
            common = len(np.intersect1d(own, runs, assume_unique=True))
            off.append(int(np.ceil(1000 * (len(runs) - common + threshold * (len(own) - common)) - 1e-6)))
        room = int(np.floor(1000 * (1 - threshold) * len(runs) + 1e-6))
        return part.select(["node", "root", "copies"]).append_column("off", pa.array(off, pa.int64())).append_column(
            "room", pa.array([room] * len(off), pa.int64()))

    own = members.join(large, "root")
    drawn = own.where("pmod(xxhash64(node), every) = 0").select("root", "runs").groupBy("root").applyInArrow(typical, "root long, typical binary")
    copied = drawn.join(large, "root").select("root", "typical", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    dealt = own.select("node", "root", "copies", "runs", F.expr("pmod(node, parts)").alias("part"))
    return (dealt.groupBy("root", "part").cogroup(copied.groupBy("root", "part"))
            .applyInArrow(measure, "node long, root long, copies long, off long, room long").checkpoint())


def certain_links(placed: DataFrame) -> DataFrame:
    """Links that follow from distances alone, counted by sorting the distances that occur in a group."""
    tally = placed.where("off <= room").groupBy("root", "room", "off").agg(F.sum("copies").alias("copies"))
    steps = tally.selectExpr("root", "off", "off AS at", "0 AS asks", "copies").union(
        tally.selectExpr("root", "off", "room - off", "1", "0L"))
    upto = Window.partitionBy("root").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    reached = steps.withColumn("reached", F.sum("copies").over(upto)).where("asks = 1").select("root", "off", "reached")
    first = placed.groupBy("root").agg(F.min(F.struct("off", "node")).alias("first")).selectExpr("root", "first.node AS b")
    return (join_summary(join_summary(placed, reached, ["root", "off"]), first, ["root"])
            .selectExpr("node AS a", "b", "reached - if(2 * off <= room, copies, 0) AS linked").where("linked > 0"))


def verified(groups: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Per node: nodes it is linked to, and how many rows its links lead to, in one or more rows.

    In a large group, members are first compared with its typical text. Pairs for which that doesn't
    prove a link, and all pairs of small groups, are compared run by run.
    """
    wanted = groups.join(nodes.select("node", "key", "size", "copies"), "node").checkpoint()
    large = wanted.groupBy("root").agg(F.count("*").alias("n"), F.sum("size").alias("runs")).where(
        f"n > {PART_NODES} OR runs > {PART_RUNS}").selectExpr(
        "root", f"ceil(greatest(n / {PART_NODES}, runs / {PART_RUNS})) AS parts",
        f"ceil(greatest(n / {DRAWN}, runs / {PART_RUNS})) AS every").checkpoint()

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            keys, offsets = shingle_runs(TextBlock(batch.column("text")), width)
            own = [np.unique(keys[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "runs": pa.array(own, pa.binary())})

    texts = docs.join(wanted.select("node", "key"), "key").select("node", "text").mapInArrow(sets, "node long, runs binary")
    members = texts.dropDuplicates(["node"]).join(wanted.select("node", "root", "copies", "size"), "node").checkpoint()
    placed = distances(members, large, threshold)
    furthest = placed.groupBy("root").agg(F.max("off").alias("furthest"))
    open_pairs = join_summary(placed, furthest, ["root"]).select("node", "off", "room", (F.col("off") + F.col("furthest") > F.col("room")).alias("open"))
    unsure = (wanted.join(open_pairs, "node", "left").where("coalesce(open, true)")
              .select("node", "root", "copies", F.coalesce("off", F.lit(0)).alias("off"), F.coalesce("room", F.lit(-1)).alias("room"),
                      F.expr("coalesce(2 * off <= room, false)").alias("settled"),
                      F.greatest("size", F.lit(PART_RUNS // PART_NODES)).alias("weight")))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        node, part, copies, off = (cell.column(c).to_numpy() for c in ("node", "part", "copies", "off"))
        runs = [np.frombuffer(v.as_buffer(), np.uint64) for v in cell.column("runs")]
        size = np.array([len(r) for r in runs])
        codes = np.unique(np.concatenate(runs), return_inverse=True)[1]
        runs, held = np.split(codes, np.cumsum(size)[:-1]), np.zeros(len(codes), bool)
        a, b, room = (cell.column(c)[0].as_py() for c in ("a", "b", "room"))
        others, links = np.flatnonzero(part == b), [np.zeros((2, 0), np.int64)]
        for x in np.flatnonzero(part == a):
            y = others[others > x] if a == b else others
            y = y[(off[x] + off[y] > room) & (np.minimum(size[x], size[y]) >= threshold * np.maximum(size[x], size[y]))]
            if len(y):
                held[runs[x]] = True
                common = np.add.reduceat(held[np.concatenate([runs[k] for k in y])], np.cumsum(size[y]) - size[y], dtype=np.int64)
                held[runs[x]] = False
                y = y[common + 1e-9 >= threshold * (size[x] + size[y] - common)]
                links.append(np.stack([np.full(len(y), x), y]))
        x, y = np.concatenate(links, axis=1)
        linked = np.bincount(x, copies[y], len(node)) + np.bincount(y, copies[x], len(node))
        some = np.flatnonzero(linked)
        return pa.table({"a": node[some], "b": node[roots_of(len(node), x, y)[some]], "linked": linked[some].astype(np.int64)})

    compared = (in_cells(unsure, "root", PART_RUNS).join(members.select("node", "runs"), "node").groupBy("root", "a", "b")
                .applyInArrow(compare, "a long, b long, linked long"))
    return certain_links(placed).union(compared)


def contracted(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes, but lead from each to its smallest neighbour only.

    The other neighbours are linked to that one instead, which many nodes have in common.
    """
    least = links.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    return (links.groupBy("a").agg(F.min("b").alias("b"))
            .union(least.where("b != least").select("b", "least").distinct()).distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``.

    Every round takes the smallest root among the neighbours and then the root
    of that root, so long chains shorten by half each time.
    """
    links = contracted(links.select("a", "b")).checkpoint()
    both = links.union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near, roots.node == near.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        step = step.checkpoint()
        up = step.select(F.col("node").alias("root"), F.col("root").alias("above"))
        after = step.join(up, "root", "left").select("node", "old", F.coalesce("above", "root").alias("root")).checkpoint()
        roots = after.select("node", "root")
        if after.where("root != old").isEmpty():
            return roots


def near_duplicate_classes(docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD,
                           recall: float = RECALL) -> DataFrame:
    """Per row of ``docs``: ``key``, ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows that are copies or near copies of the row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), "text")
    signed = signatures(keyed, width, prefix_length(threshold, recall)).checkpoint()
    nodes = signed.groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("copies"), *(
        F.first(c).alias(c) for c in ("size", "low", "high", "labels"))).checkpoint()
    groups = components(candidates(nodes, threshold))
    links = verified(groups, nodes, keyed, width, threshold).checkpoint()

    copies = nodes.select("node", "copies")
    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    placed = (copies.join(linked, "node", "left").join(components(links), "node", "left")
              .select("node", F.coalesce("root", "node").alias("root"),
                      (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    rows = (keyed.select("doc_id", "key")
            .join(signed.select("key", "node").distinct(), "key", "left").join(placed, "node", "left")).checkpoint()
    names = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "root", "left").select(
        "key", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "root")


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class, that of the smallest id; rows without words stay."""
    classes = near_duplicate_classes(docs)
    kept = (classes.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "key")).alias("first"))
            .select("first.key"))
    name = max(docs.columns, key=len) + "_key"
    rows = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    wordless = classes.where("root is null").select("key").distinct()
    first = rows.join(kept, F.col(name) == kept["key"], "left_semi").dropDuplicates([name])
    return first.unionByName(rows.join(wordless, F.col(name) == wordless["key"], "left_semi")).drop(name)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "class_id", "n_links")
