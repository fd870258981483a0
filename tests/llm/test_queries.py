"""Registered corpus jobs over whole tables against plain versions of what they promise."""

import os
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadflow.llm import queries
from roadflow.llm.tokenizer import tokenizer_file


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_whole_documents_are_packed(spark, tables):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_file())
    docs = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    wanted = []
    for d in docs:
        ids = np.array([*library.encode(d["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        ends = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            wanted.append((d["doc_id"], piece, start, end - start, crc32(ids[start:end].tobytes())))
    rows = queries.pack_whole_documents(spark, tables).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(wanted)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024
    least = max(-(-sum(filled.values()) // 1024), sum(n > 512 for *_, n, _ in wanted))
    assert len(filled) <= least * 1.01 + 1


def test_packed_documents(spark, tables):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_file())
    pieces, by_sequence = {}, {}
    for r in queries.pack_documents(spark, tables).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    docs = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    assert len(pieces) == len(docs)
    for d in docs:
        ids, end = np.array([*library.encode(d["text"] or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for start, length, crc, total in sorted(pieces[d["doc_id"]]):
            assert start == end and total == len(ids) and crc == crc32(ids[start : start + length].tobytes())
            end += length
        assert end == len(ids)
    padding = 0
    for held in by_sequence.values():
        held.sort()
        assert [at for at, _ in held] == np.cumsum([0, *[n for _, n in held[:-1]]]).tolist()
        size = sum(n for _, n in held)
        padding += 0 if size & (size - 1) == 0 else 1024 - size
    assert padding < 0.02 * 1024 * len(by_sequence)


def test_languages_are_learnt_without_held_out_documents(spark, tables):
    docs = {d["doc_id"]: d for d in pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text", "lang"]).to_pylist()}
    rows = queries.identify_languages(spark, tables).collect()
    assert {r.doc_id for r in rows} == docs.keys() and len(rows) == len(docs)
    known = {d["lang"] for d in docs.values()} - {None}
    right = []
    for r in rows:
        d = docs[r.doc_id]
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in d["text"] or "")) and r.lang_pred in known | {"und"}
        if r.held_out and d["lang"] and r.lang_pred != "und":
            right.append(r.lang_pred == d["lang"])
    assert np.mean(right) > 0.95


def test_linked_near_duplicates(spark, tables):
    table = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
    docs = sorted(pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist(), key=lambda d: d["doc_id"])
    sets, holders = [], {}
    for i, d in enumerate(docs):
        words = (d["text"] or "").encode().translate(table).split()
        sets.append({tuple(words[j : j + 3]) for j in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()})
        for shingle in sets[i]:
            holders.setdefault(shingle, []).append(i)
    of = list(range(len(docs)))
    for i, own in enumerate(sets):
        shared = Counter(j for shingle in own for j in holders[shingle] if j < i)
        for j, n in shared.items():
            if 100 * n >= 85 * (len(own) + len(sets[j]) - n) and of[i] != of[j]:
                low, high = sorted((of[i], of[j]))
                of = [low if c == high else c for c in of]
    wanted = {d["doc_id"]: (len(own), docs[c]["doc_id"], c == i) for i, (d, own, c) in enumerate(zip(docs, sets, of))}
    rows = queries.link_near_duplicates(spark, tables).collect()
    assert len(rows) == len(docs) and {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == wanted


def test_nearest_embeddings(spark, tables):
    rows = pq.read_table(f"{tables}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    rows = [r for r in rows if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    ids, x = np.array([r["vec_id"] for r in rows]), np.array([np.floor(1024 * np.array(r["embedding"], float)) for r in rows])
    wanted = set()
    for i in np.flatnonzero(ids % 100 == 0):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i][:10]
        wanted |= {(int(ids[i]), rank, int(ids[j]), int(score[j])) for rank, j in enumerate(order, 1)}
    found = queries.search_embeddings(spark, tables).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_quality_of_every_document(spark, tables):
    rows = queries.score_quality(spark, tables).collect()
    ids = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id"])["doc_id"].to_pylist()
    assert sorted(r.doc_id for r in rows) == sorted(ids) and all(0 <= r.quality <= 1 and r.keep == (r.quality >= 0.5) for r in rows)
