"""The whole pipeline on a small corpus with known copies, benchmark passages and addresses. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ré", "tu", "za", "po", "ne") for b in ("n", "sto", "vel", "ri", "da", "mok")]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """The folder with the tables, and the folder of the finished run."""
    draw, root = random.Random(8), tmp_path_factory.mktemp("corpus")
    text = lambda n: " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(n))
    passage = text(40)
    rows = [(k, text(draw.randrange(80, 300))) for k in range(60)]
    rows += [(100 + k, rows[k][1]) for k in range(10)] + [(200 + k, rows[k][1] + " " + text(2)) for k in range(10)]
    rows += [(300 + k, f"{text(60)} {passage} {text(60)}") for k in range(5)]
    rows += [(400, "same words again " * 60), (401, "short"), (402, None)]
    rows += [(500 + k, f"{text(90)} mail ann{k}@example.org or +49 30 5550{k:03} {text(20)}") for k in range(20)]
    spark.createDataFrame([(*r, "xx", "web", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    corpus_pipeline.run(spark, str(root), f"{root}/run")
    return str(root)


def ids(spark, path):
    return {r.doc_id for r in spark.read.parquet(path).select("doc_id").collect()}


def test_what_is_left(spark, stored):
    assert ids(spark, f"{stored}/run/packing") == {*range(60), *range(500, 520)}
    redacted = spark.read.parquet(f"{stored}/run/redaction")
    assert redacted.where("text LIKE '%@%' OR text LIKE '%5550%'").isEmpty()
    assert redacted.where(F.col("doc_id") >= 500).where("text LIKE '%<EMAIL>%' AND text LIKE '%<PHONE>%'").count() == 20


def test_a_second_run_goes_on_where_the_first_ended(spark, stored, monkeypatch):
    def broken(*_):
        raise AssertionError("a finished stage ran again")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, broken) for name, _ in corpus_pipeline.STAGES])
    assert corpus_pipeline.run(spark, stored, f"{stored}/run").count() >= 80
