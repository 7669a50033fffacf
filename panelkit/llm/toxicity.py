"""Score texts for toxicity, learning from confirmed toxic texts and unlabelled ones.

Reviewers confirm toxic texts; that nobody flagged the others doesn't make them
harmless. So the classifier never trains on negatives. It takes unlabelled
texts as a mixture that holds a known share of toxic ones, and estimates the
risk on harmless texts as the risk on the mixture less the toxic part of it. An
estimate below zero is a sign of overfitting, and training then steps back.

The model is linear over the presence of words and beginnings of words. Null and empty texts have none
and get the model's base score. With no confirmed toxic text at hand, every
score is 0. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text import NOT_LETTERS, TextBlock, blocks

PREFIXES = (4, 5, 6)


@dataclass
class WordModel:
    """Weights of known words, by ascending word hash, and the base score."""

    words: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, texts: pa.Array) -> np.ndarray:
        block = TextBlock(texts, NOT_LETTERS, lower=True)
        if not len(self.words):
            return np.zeros(block.count)
        pairs = []
        for part in word_parts(block):
            place, known = look_up(self.words, part)
            pairs.append(block.word_doc[known] * len(self.words) + place[known])
        pairs = np.unique(np.concatenate(pairs))
        total = np.bincount(pairs // len(self.words), self.weights[pairs % len(self.words)], block.count)
        return 1 / (1 + np.exp(-(total + self.base)))


def word_parts(block: TextBlock) -> Iterator[np.ndarray]:
    """Hashes of the words, and of their beginnings, which inflected and compound forms share."""
    yield block.word_hash
    for size in PREFIXES:
        yield block.hashes.of(block.word_start, np.minimum(block.word_end, block.word_start + size)) + np.uint64(size)


def look_up(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted ``known``, and whether it is there."""
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return place, known[place] == values


def word_sets(docs: DataFrame) -> list[np.ndarray]:
    """The distinct hashes of words and their beginnings of each text; meant for a bounded sample."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = TextBlock(batch.column("text"), NOT_LETTERS, lower=True)
            parts = np.stack(list(word_parts(block)))
            sets = [np.unique(parts[:, a:b]).tobytes()
                    for a, b in zip(block.word_offsets[:-1], block.word_offsets[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"words": pa.array(sets, pa.binary())})

    rows = docs.select("text").mapInArrow(run, "words binary").collect()
    return [np.frombuffer(words, np.uint64) for words in sorted(bytes(r.words) for r in rows)]


def fit_word_model(toxic: list[np.ndarray], unlabelled: list[np.ndarray], share: float,
                   words: int = 2000, steps: int = 600, rate: float = 0.05, decay: float = 3e-4) -> WordModel:
    """Minimise the non-negative risk for a mixture of which ``share`` is toxic.

    The vocabulary is the ``words`` words whose presence differs most between
    the two samples, measured against chance.
    """
    if not toxic or not unlabelled:
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    sizes = np.array([len(toxic), len(unlabelled)], float)
    seen, n_toxic = np.unique(np.concatenate(toxic), return_counts=True)
    other, n_other = np.unique(np.concatenate(unlabelled), return_counts=True)
    place, there = look_up(other, seen) if len(other) else (np.zeros(len(seen), int), np.zeros(len(seen), bool))
    n_other = np.where(there, n_other[place] if len(other) else 0, 0)
    mean = (n_toxic + n_other + 1) / sizes.sum()
    contrast = np.abs(n_toxic / sizes[0] - n_other / sizes[1]) / np.sqrt(mean * (1 / sizes).sum())
    vocabulary = np.sort(seen[np.argsort(-contrast, kind="stable")[:words]])

    def table(sets: list[np.ndarray]) -> np.ndarray:
        present = np.zeros((len(sets), len(vocabulary)), np.float32)
        for row, own in zip(present, sets, strict=True):
            if len(own) and len(vocabulary):
                place, known = look_up(vocabulary, own)
                row[place[known]] = 1
        return present

    positive, mixture = table(toxic), table(unlabelled)
    weights, base = np.zeros(len(vocabulary), np.float32), float(np.log(share / (1 - share)))
    moment, scale = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    loss = lambda z: np.logaddexp(0, z)
    for step in range(1, steps + 1):
        on_toxic, on_mixture = positive @ weights + base, mixture @ weights + base
        harmless = loss(on_mixture).mean() - share * loss(on_toxic).mean()
        pull_toxic = -share * sigmoid(on_toxic) / len(on_toxic)
        pull_mixture = sigmoid(on_mixture) / len(on_mixture)
        if harmless < 0:
            pull_toxic, pull_mixture = -pull_toxic, -pull_mixture
        else:
            pull_toxic = pull_toxic - share * sigmoid(-on_toxic) / len(on_toxic)
        slope = np.append(pull_toxic.astype(np.float32) @ positive + pull_mixture.astype(np.float32) @ mixture + decay * np.sign(weights),
                          pull_toxic.sum() + pull_mixture.sum())
        moment, scale = 0.9 * moment + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
        change = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
        weights, base = (weights - change[:-1]).astype(np.float32), base - change[-1]
    return WordModel(vocabulary, weights, float(base))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, whose labels serve for judging the model alone."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 == 1


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 3000, max_unlabelled: int = 6000) -> WordModel:
    """Fit on at most ``max_toxic`` confirmed toxic and about ``max_unlabelled`` other texts.

    Held-out documents take no part. The share of toxic texts in the mixture is
    their share among the labelled rows used.
    """
    usable = labels.where(~held_out()).where("toxic is not null")
    share = usable.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return fit_word_model([], [], 0.5)
    chosen = (usable.where("toxic = 1").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_toxic))
    toxic = word_sets(docs.join(F.broadcast(chosen), "doc_id"))
    part = min(1.0, max_unlabelled / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.lit(int(part * (1 << 30)))
    return fit_word_model(toxic, word_sets(docs.where(~held_out()).where(drawn)), share)


def score_toxicity(docs: DataFrame, model: WordModel, threshold: float = 0.7) -> DataFrame:
    """One row per row of ``docs`` with its score from 0 to 1."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "score": model.score(batch.column("text"))})

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
            .mapInArrow(run, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs, fit_toxicity(docs, labels))
