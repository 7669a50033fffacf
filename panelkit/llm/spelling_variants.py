"""Group the spellings of a word: misspelled words and the frequent word each stands for.

Two words are near if one letter added, left out or replaced turns one into the other. The
near word that occurs most is a word's form, if it is much more frequent; forms of forms
lead to its root.

Near words agree on all but a piece of their letters. The vocabulary is therefore filed by
what remains without one piece, first by halves: words with the same first half are a
stretch of the sorted vocabulary, those with the same second half a list of their own. Each
list is scanned in order. Lists that are too long for one task are filed again by
smaller pieces, which loses no pair.

Null texts have no words; repeated rows count each time. A table without words gives an
empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import blocks
from panelkit.session import ensure_checkpoint_dir

MIN_LETTERS, MIN_COUNT, FORM_RATIO = 6, 5, 5
#: Words of the longest list that one task scans, and different words that a task counts before passing them on.
LONGEST_LIST, COUNTED = 50_000, 200_000
#: Words whose lists one task scans.
WORDS_IN_TASK = 20_000
#: Words in this many pieces aren't cut further: few words differ only in so small a piece.
FINEST = 64
#: Letters are a-z and all from À to ÿ; A-Z are read in lower case. In Latin-1 every one is a byte.
LETTERS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0xC0 else 0x20 for c in range(256))
FAR = 2


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for the words of ``docs.text`` that are long and frequent enough."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            long = [w for w in counts if len(w) >= min_letters]
            return pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in long], pa.string()),
                                               "n": pa.array([counts[w] for w in long], pa.int64())})

        for batch in blocks(batches):
            for text in batch.column(0).to_pylist():
                counts.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def shared_letters(a: str, b: str) -> int:
    """How many letters ``a`` and ``b`` have in common at their start."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def one_edit_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """The places of all pairs in a sorted list of different words that are one edit apart.

    For every word the later ones are scanned. Row d of their edit matrix depends on their
    first d letters, so it stays for as many letters as neighbours in the list share. It
    has three cells, the edits to the word's first d - 1, d and d + 1 letters; others take
    more than one edit. If all three do, every word that begins with these d letters is skipped.
    """
    shared = [0, *map(shared_letters, words, words[1:])]
    for i, word in enumerate(words):
        size, rows, k = len(word), [(FAR, 0, 1)], i + 1
        while k < len(words):
            other = words[k]
            if k > i + 1:
                del rows[shared[k] + 1:]
            for d in range(len(rows), len(other) + 1):
                letter, (less, same, more) = other[d - 1], rows[-1]
                left = min(less + (d < 2 or word[d - 2] != letter), same + 1) if d <= size + 1 else FAR
                middle = min(same + (word[d - 1] != letter), more + 1, left + 1) if d <= size else FAR
                right = min(more + (word[d] != letter), middle + 1) if d < size else FAR
                rows.append((left, middle, right))
                if min(rows[-1]) >= FAR:
                    k = bisect_left(words, other[:d] + "\U0010FFFF", k)
                    break
            else:
                if abs(size - len(other)) < 2 and rows[len(other)][size - len(other) + 1] == 1:
                    yield i, k
                k += 1


def near_words(words: DataFrame, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Both orders, ``word`` and ``near``, of every pair of different ``words`` one edit apart."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(a, b) for words in batch.column(0).to_pylist() for i, k in one_edit_pairs(words)
                     for a, b in ((words[i], words[k]), (words[k], words[i]))]
            yield pa.RecordBatch.from_arrays([pa.array([p[side] for p in pairs], pa.string()) for side in (0, 1)], ["word", "near"])

    tasks = max(words.sparkSession.sparkContext.defaultParallelism, words.count() // WORDS_IN_TASK)
    found, open_, pieces = None, words.select("word"), 2
    while True:
        # A word of m letters and one of m or m + 1 agree before and after one of the pieces of m letters.
        filed = open_.selectExpr("word", f"""explode(flatten(transform(array(length(word) - 1, length(word)), m ->
            transform(sequence(0, {pieces - 1}), p -> struct(m, p, substr(word, 1, m * p div {pieces}) AS head,
            right(word, int(m - m * (p + 1) div {pieces})) AS tail))))) AS rest""")
        lists = filed.groupBy("rest").agg(F.count("*").alias("size")).where("size > 1")
        longest_list = longest_list if pieces < FINEST else 1 << 62
        pairs = (filed.join(lists.where(F.col("size") <= longest_list), "rest").groupBy("rest")
                 .agg(F.sort_array(F.collect_list("word")).alias("words")).select("words").repartition(tasks)
                 .mapInArrow(scan, "word string, near string"))
        found = pairs if found is None else found.unionByName(pairs)
        long = lists.where(F.col("size") > longest_list).select("rest").checkpoint()
        if long.isEmpty():
            return found.distinct()
        open_, pieces = filed.join(long, "rest", "left_semi").select("word").distinct().checkpoint(), 2 * pieces


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that its forms lead to. Every round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        further = steps.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"),
                                                           F.col("ahead").isNotNull().alias("moved")).checkpoint()
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: float = FORM_RATIO, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Per word of ``docs.text``: ``form``, ``root``, its count ``n``, the number of near words and the form's count.

    A word's form is the most frequent near word, the first in code-point order among
    equals, if it occurs at least ``ratio`` times as often.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than the word")
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, min_letters, min_count).checkpoint()
    near = (near_words(words, longest_list).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    judged = (words.join(near, "word", "left").withColumn("is_form", -F.col("best.less") >= ratio * F.col("n"))
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("IF(is_form, best.near, NULL) AS form"),
                      F.expr("IF(is_form, -best.less, NULL) AS form_n")).checkpoint())
    return (judged.join(roots(judged.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
