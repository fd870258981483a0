"""Fingerprints of shifted texts without spaces, and neighbours of odd keys; plain versions of the whole job."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadflow.llm import queries, winnowing
from tests.llm.test_queries import tables as tables


@pytest.mark.parametrize("alphabet", ["天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏", "กขคงจฉชซญฐณดตถทธนบปผฝพฟภมยรลวศสหอฮ", "ABCDEFGHIJKLMabcdefghijklm0123456789+/"])
def test_shifted_texts_without_spaces_match(spark, alphabet):
    rng = random.Random(1)
    text = "".join(rng.choices(alphabet, k=600))
    df = spark.createDataFrame([(text, text[1:]), (text, text[301:] + "".join(rng.choices(alphabet, k=300)))], "a string, b string")
    df = winnowing.add_fingerprint(winnowing.add_fingerprint(df, "a", "x"), "b", "y")
    shifted, half = (r[0] for r in df.select(winnowing.likeness("x", "y")).collect())
    assert shifted > 0.9 and 0.2 < half < 0.5


def test_every_row_has_a_next_one(spark):
    keys = [None, None, 5, 5, 5, -3, *range(10**12, 10**12 + 50), *range(100)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, n int").repartition(3)
    found = winnowing.with_next(df, "k", {"next": "k", "next_n": "n"}).collect()
    assert len(found) == len(keys) and all(r.next_n is not None for r in found)
    order = lambda k: (k is not None, k or 0)
    assert sorted((r.next for r in found), key=order)[-5:] == sorted(keys[2:])[-5:]


def test_ranges_hold_about_as_many_rows_each(spark):
    far = spark.range(20_000).select(F.when(F.col("id") < 200, F.col("id") * 10**12).otherwise(F.col("id")).alias("k"))
    sizes = []
    winnowing.with_next(far, "k", {"next": "k"}, prepare=lambda df: sizes.extend(r["count"] for r in df.groupBy("_bucket").count().collect()) or df)
    assert max(sizes) <= 4 * 20_000 / winnowing.KNOTS


def test_documents_of_whole_tables(spark, tables):
    docs = sorted(pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist(), key=lambda d: -d["doc_id"])
    texts = [d["text"] or "" for d in docs]
    rows = {r.doc_id: r for r in queries.fingerprint_documents(spark, tables).collect()}
    prints = {}
    for d, text, other in zip(docs, texts, [*texts[1:], texts[0]]):
        half = len(text) // 2
        r = rows.pop(d["doc_id"])
        edited = text[: len(text) - half] + other[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint and prints.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
    assert not rows
