"""From raw documents to packed training sequences, in five stages.

Texts that repeat themselves go, then all but one of each group of near copies,
then documents that contain benchmark passages. Personal data in the rest is
redacted, and the texts are packed into sequences. Each stage's result is
stored; a run that is given the folder of one that broke off goes on after its last
finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.benchmark_overlap import drop_contaminated
from panelkit.llm.near_duplicates import keep_one_per_class
from panelkit.llm.packing import pack_documents
from panelkit.llm.personal_data import fit_span_model, redact_documents
from panelkit.llm.quality_rules import drop_repetitive
from panelkit.session import run_dir
from panelkit.sources.versions import is_complete


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable part of benchmark text."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    redacted = redact_documents(docs, fit_span_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document in the training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("redaction", redaction),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents in ``data_dir``, stored in ``folder`` or a new one below the shared folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), folder or run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if not is_complete(spark, path):
            stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
