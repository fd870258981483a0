"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, written as Parquet, and applies one operator of ``roadflow.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import language_mixture, near_duplicates, packing, repeated_passages, secret_scan
from roadflow.llm.tokenizer import tokenizer_file
from roadflow.session import work_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language (no letter at all), and label the others by their text."""
    model = language_mixture.fit(docs, "text", "lang")
    found = language_mixture.identify(docs.select(COLUMNS), "text", model)
    return found.where(F.col("lang_pred") != language_mixture.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Every document once, with an id that no other has.

    Rows alike in id and text become one. A document without an id gets a hash of its text; of different
    texts under one id, one keeps it and the others get a hash of id and text.
    """
    docs = docs.select(COLUMNS).withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))
    shared = docs.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if shared.isEmpty():
        return docs
    rest = [c for c in COLUMNS if c not in ("doc_id", "text")]
    texts = docs.join(shared, "doc_id", "left_semi").groupBy("doc_id", "text").agg(F.min(F.struct(rest)).alias("rest")).checkpoint()
    first = texts.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("first"))
    own = F.when(F.xxhash64("text") == F.col("first"), F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text"))
    texts = texts.join(first, "doc_id").select(own.alias("doc_id"), "text", "rest.*")
    return docs.join(shared, "doc_id", "left_anti").unionByName(texts)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that five-word shingles link at 80% or more."""
    docs = with_own_ids(docs)
    found = near_duplicates.near_duplicates(docs, "text", "doc_id")
    kept = found.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of 200 bytes or more that occur again out of the texts; drop documents left blank."""
    cut = repeated_passages.remove_repeats(docs.select(COLUMNS), "text", "doc_id", as_text=True)
    cut = cut.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.trim("text") != "").select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials that belong to one owner; examples copied widely stay."""
    masked = secret_scan.redact(docs.select(COLUMNS), "text", "doc_id", "source", "doc_id")
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, as pieces of documents with their ids."""
    return packing.pack(docs, "text", "doc_id", tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written to the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
