"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before kept and
``sf_dir`` the folder of the other tables. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekline.llm import decontamination, jaccard_join, packing, quality, toxicity
from weekline.llm.jobs import tokenizer_path
from weekline.llm.storage import store, temporary_tables
from weekline.sinks.workspace import delete_own_path, new_run_dir
from weekline.sources.tables import read_table


#: Fewest words of a document, and of a benchmark item that makes a document go.
SHORTEST, LEAK_WORDS = 1, 5


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, whatever columns it adds."""
    own = {c: f"__own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    return judge(docs.withColumnsRenamed(own)).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _judged(docs, lambda rows: toxicity.score_toxicity(rows, model).where("toxicity < 0.5"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break a quality rule go."""
    return quality.keep_good(docs, SHORTEST)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies one document stays.

    Rows are numbered here, so documents without an id, or with an id that another text
    also has, are judged by their texts like all others.
    """
    rows = store(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = jaccard_join.similar_documents(rows.select(F.col("__row").alias("doc_id"), "text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__row"))
    return rows.join(copies, "__row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go, unless it is so short that it stands there by chance."""
    items = read_table(spark, sf_dir, "benchmark")
    clean = ~F.exists("leaks", lambda leak: leak["n_words"] >= LEAK_WORDS)
    return _judged(docs, lambda rows: decontamination.find_leaks(rows, items).where(clean))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each stored before the next one reads it. Only the last one's result stays."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            kept = stage(spark, docs, sf_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
        if before:
            delete_own_path(spark, before)
        before = path
    return docs
