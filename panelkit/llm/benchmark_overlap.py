"""Find benchmark passages inside documents, as a join on rare word runs.

A passage of a benchmark item counts as found where 13 consecutive words of the
item stand in a document in the same order (all words of a shorter item). The
shingles of an item are its runs of up to three words. A stretch of a document
can only hold a passage if it holds the passage's rarest shingle, so the join
looks for that one alone; the place of the shingle in the passage then fixes
where the passage would start, and the remaining shingles must stand at their
places from there on.

Words are runs of ASCII letters, digits and non-ASCII characters, in lower case
(A-Z only). Null and empty texts have no words and are clean, as are items
without words. Repeated rows of either table change no verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import ensure_checkpoint_dir

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHINGLE = 3
#: An index of passages up to this many rows travels to every task; a larger one is joined by shuffling.
BROADCAST_ROWS = 200_000


def words_of(text: str) -> Column:
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), LETTERS, LETTERS.lower())
    return F.array_remove(F.split(lower, WORD_BREAK), "")


def shingles(words: str, width: int) -> Column:
    """Hashes of the runs of ``width`` words, in order."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(width))
    return F.expr(f"CASE WHEN size({words}) >= {width} THEN "
                  f"transform(sequence(0, size({words}) - {width}), i -> xxhash64({parts})) "
                  f"ELSE array() END")


def passages(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per distinct passage and item: its number of words and its shingles."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words")).where("size(words) > 0")
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - window)))
    cut = items.select("item_id", starts.alias("start"), "words").selectExpr(
        "item_id", f"slice(words, start + 1, {window}) words").distinct()
    width = F.least(F.size("words"), F.lit(SHINGLE))
    keys = F.coalesce(*(F.when(width == w, shingles("words", w)) for w in range(1, SHINGLE + 1)))
    return cut.select("item_id", F.xxhash64("words").alias("passage"), F.size("words").alias("length"),
                      width.alias("width"), keys.alias("keys"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs``: its words, the words inside benchmark passages, and the items found.

    The result has ``key`` (identifies equal rows), ``doc_id``, ``n_words``,
    ``n_hit`` and ``items``, a sorted array.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    known = passages(benchmark, window).checkpoint()
    found = known.select("width", F.explode("keys").alias("shingle")).distinct()
    size, widths = found.count(), [r.width for r in found.select("width").distinct().collect()]
    sized = F.broadcast if size <= BROADCAST_ROWS else (lambda side: side)

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), words_of("text").alias("words"))
    places = None
    for width in widths:
        run = (texts.select("doc_id", "key", F.posexplode(shingles("words", width)).alias("at", "shingle"))
               .join(sized(found.where(F.col("width") == width).select("shingle")), "shingle")
               .withColumn("width", F.lit(width)))
        places = run if places is None else places.unionByName(run)
    counted = texts.select("doc_id", "key", F.size("words").alias("n_words"))
    if places is None:
        return counted.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    places = places.distinct().checkpoint()

    rarity = places.groupBy("width", "shingle").count()
    rarest = Window.partitionBy("item_id", "passage").orderBy("count", "shift")
    index = (known.select("item_id", "passage", "length", "width", "keys", F.posexplode("keys").alias("shift", "shingle"))
             .join(rarity, ["width", "shingle"]).withColumn("place", F.row_number().over(rarest)).where("place = 1"))
    parts = index.select("passage", "length", "width", "shingle", "shift", "keys").distinct()
    candidates = (places.join(parts, ["width", "shingle"]).where("at >= shift")
                  .select("doc_id", "key", "passage", "length", "width", (F.col("at") - F.col("shift")).alias("start"), "keys"))
    wanted = candidates.select("doc_id", "key", "passage", "length", "width", "start", F.size("keys").alias("needed"),
                               F.posexplode("keys").alias("step", "shingle")).withColumn("at", F.expr("start + step"))
    held = places.withColumnRenamed("doc_id", "held_id")
    matched = (wanted.join(held, ["key", "width", "at", "shingle"]).where(F.col("doc_id").eqNullSafe(F.col("held_id")))
               .groupBy("doc_id", "key", "passage", "length", "start", "needed").count().where("count = needed"))

    hit = (matched.select("doc_id", "key", F.explode(F.expr("sequence(start, start + length - 1)")).alias("at")).distinct()
           .groupBy("doc_id", "key").agg(F.count("*").alias("n_hit")))
    items = (matched.select("doc_id", "key", "passage").distinct().join(known.select("passage", "item_id"), "passage")
             .groupBy("doc_id", "key").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    same = lambda a, b: a.doc_id.eqNullSafe(b.doc_id) & (a.key == b.key)
    found_in = hit.join(items, same(hit, items)).select(hit.doc_id, hit.key, "n_hit", "items")
    return (counted.join(found_in, same(counted, found_in), "left")
            .select(counted.doc_id, counted.key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


CONTAMINATED = "n_hit > 0 AND 20 * n_hit >= n_words"


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` of which less than a twentieth is benchmark text."""
    bad = benchmark_hits(docs, benchmark).where(CONTAMINATED).select("key").distinct()
    return docs.join(bad, F.xxhash64(docs["doc_id"], docs["text"]) == bad["key"], "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in every document."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_hits(docs, benchmark).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"))
