"""Repeated passages in odd tables, and the whole job against every string of 200 bytes."""

import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq

from roadflow.llm import queries, repeated_passages
from tests.llm.test_queries import tables as tables


def without_repeats(texts, length):
    """Per text the kept bytes and the number of removed runs."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(hash(d[i : i + length]) for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone, end = bytearray(len(d)), 0
        for i in range(len(d) - length + 1):
            if counts[hash(d[i : i + length])] > 1:
                gone[max(i, end) : i + length] = b"\1" * (i + length - max(i, end))
                end = i + length
        yield bytes(b for b, g in zip(d, gone) if not g), sum(g and not before for before, g in zip(b"\0" + gone, gone))


def test_rows_without_ids_of_their_own(spark):
    rng = random.Random(3)
    own = lambda n: "".join(rng.choices("abcdé ", k=n))
    passage = own(60)
    texts = [own(50) + passage + own(20), passage, None, "", own(90), *[own(30) + passage] * 3]
    rows = [(i, t, f"k{n}", n, 1) for n, (i, t) in enumerate(zip([1, 1, None, None, 2, 2, 3, 3], texts))]
    df = spark.createDataFrame(rows, "doc_id long, text string, _key string, own int, _runs int").repartition(3)
    found = repeated_passages.remove_repeats(df, "text", "doc_id", length=40)
    assert found.columns == [*df.columns, "kept", "n_bytes", "n_removed", "removed"]
    assert [(bytes(r.kept), len(r.removed)) for r in found.orderBy("own").collect()] == list(without_repeats(texts, 40))


def test_documents_of_whole_tables(spark, tables):
    docs = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    rows = {r.doc_id: r for r in queries.remove_repeated_passages(spark, tables).collect()}
    assert len(rows) == len(docs)
    for d, (kept, spans) in zip(docs, without_repeats([d["text"] for d in docs], 200)):
        size = len((d["text"] or "").encode())
        assert tuple(rows[d["doc_id"]])[1:] == (size, size - len(kept), spans, hashlib.sha256(kept).hexdigest())
