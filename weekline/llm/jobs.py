"""The operators of this package applied to whole tables of a folder.

Each job takes (spark, tables_dir) and returns one row per document, page or piece, with
short digests in place of texts and token ids. The tokenizer's folder is read from the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekline.llm import (
    decontamination,
    jaccard_join,
    licenses,
    packing,
    phrases,
    quality,
    repeats,
    sharding,
    storage,
    token_files,
    toxicity,
    url_filter,
    warc,
)
from weekline.sinks.workspace import new_run_dir
from weekline.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = packing.cut_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    keyed = storage.store(
        pieces.select("doc_id", "piece", "start", F.col("length").cast("long"), _ids_crc32())
        .withColumn("piece_key", F.monotonically_increasing_id()),
        "pieces",
    )
    places = packing.place_pieces(keyed.select("piece_key", F.col("length").cast("int")))
    return keyed.join(places, "piece_key").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", F.col("offset").cast("long")
    )


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids as written to Arrow files and read back."""
    manifest = token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), tokenizer_path(), new_run_dir(spark, "token-files")
    )
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", _ids_crc32())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document; a fifth of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and the cascade's verdict for every document."""
    return quality.judge(read_table(spark, tables_dir, "documents")).drop("text", "lang", "source", "n_chars")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that occur most above chance."""
    return phrases.mine_collocations(read_table(spark, tables_dir, "documents"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has too."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    text = F.coalesce("text", F.lit(""))
    keys = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(keys, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as written to WARC archives and read back."""
    archives = warc.write_warc(read_table(spark, tables_dir, "pages"), new_run_dir(spark, "warc"))
    return warc.read_warc(archives).drop("url", "payload")


def license_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices per document; phrases that name a licence are counted apart."""
    scanned = licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    places = F.col("license_scan.places")
    phrases = F.filter(places, lambda p: p["phrase"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")

    return scanned.select(
        "doc_id",
        F.col("license_scan.n_words").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["coverage"])), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, a row per document and item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", "leak.*", (F.col("leak.shared") / F.col("leak.n_shingles")).alias("containment")
    )


#: Hosts and paths whose standing is known.
URL_RULES = [
    url_filter.UrlRule("allow", "com"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the rule that decides on its url, or its host's standing among its neighbours."""
    judged = url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
