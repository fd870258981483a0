"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import complement_packing, cotraining, language_mixture, lexicon, near_duplicates, packing, repeated_passages, secret_scan, voronoi_knn, winnowing
from roadflow.llm.tokenizer import tokenizer_file
from roadflow.sources.tables import read_table


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens: one row for each piece, with the CRC-32 of its ids."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), "text", "doc_id", tokenizer_file())
    return packed.select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_whole_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of 1024 tokens as can be, cut only if longer: one row for each piece, with the CRC-32 of its ids."""
    packed = complement_packing.pack_whole(read_table(spark, tables_dir, "documents"), "text", "doc_id", tokenizer_file(), end_id=2)
    length = (F.length("tokens") / 4).cast("long").alias("length")
    return packed.select("doc_id", "piece", "start", length, F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans; a source is an owner, a document a repository."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents"), "text", "doc_id", "source", "doc_id")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secret_scan.PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents, chosen by their id's CRC-32, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_mixture.fit(docs.where(~held_out), "text", "lang")
    found = language_mixture.identify(docs.select("doc_id", "text"), "text", model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with hashes of their ids and of the text that these decode to."""
    docs, tokenizer = read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file()
    encoded = lexicon.encode(docs, "text", tokenizer, lexicon.build_lexicon(docs, "text", tokenizer))
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, whose second half comes from the next document.

    ``near_edited`` and ``near_next`` say how alike a document's fingerprint is to the copy's and the next document's.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = winnowing.with_next(docs, "doc_id", {"next_text": "text", "next": "own"}, prepare=lambda df: winnowing.add_fingerprint(df, "text", "own"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    paired = paired.select("doc_id", n.cast("long").alias("n_chars"), "own", "next", edited.alias("edited"))
    paired = winnowing.add_fingerprint(paired, "edited", "changed")
    return paired.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), winnowing.as_string("own").alias("fingerprint"),
        winnowing.as_string("changed").alias("edited_fingerprint"), winnowing.likeness("own", "changed").alias("near_edited"), winnowing.likeness("own", "next").alias("near_next"),
    )


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to 85% or more; the smallest id of each is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), "text", "doc_id", words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the bytes under any repeated string of 200 bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeats(docs, "text", "doc_id")
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document from co-trained text and page classifiers; ``keep`` from one half on."""
    docs = read_table(spark, tables_dir, "documents")
    lines = F.size(F.split("text", "\n"))
    docs = docs.select("doc_id", "text", "source", "lang", "n_chars", lines.alias("lines"), (F.length("text") / lines).alias("line_chars"))
    page = ["source", "lang", "n_chars", "lines", "line_chars"]
    model = cotraining.fit(docs, "text", page, "doc_id", read_table(spark, tables_dir, "labels"), "quality")
    return cotraining.score(docs, "text", page, model).select("doc_id", "quality", "text_quality", "page_quality", (F.col("quality") >= 0.5).alias("keep"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rows with the highest inner product for every hundredth vector, in units of 1/1024."""
    rows = read_table(spark, tables_dir, "embeddings").where(voronoi_knn.valid_vector("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"), (F.col("vec_id") % 100 == 0).alias("is_query"), F.lit(True).alias("is_data"))
    return voronoi_knn.top_products(vectors, 10).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
