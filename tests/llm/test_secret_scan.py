"""Secrets in tables with repeated, missing and clashing columns, against a plain version. All credentials are made up for the test."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from roadflow.llm import queries, secret_scan
from tests.llm.test_queries import tables as tables

OWN = "Zx9Qw3Er5Ty7Ui1Op2As"
PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 0, 18),
    "hex": ("[0-9a-f]+", 0, 0, 16),
}


def test_rows_that_share_a_key_keep_their_own_texts(spark):
    rows = [(1, f"password = {OWN}", "a", "k", "s"), (1, "clean text", "a", "k", "s"), (1, "clean text", "b", "k", "s"), (None, f"see {OWN}", None, "k", "s"), (None, None, None, None, None)]
    rows += [(1, f"password = {OWN}", "a", "k", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _key string, secrets string")
    clean = secret_scan.redact(df, "text", "doc_id", "source", "doc_id")
    assert clean.columns == df.columns
    assert sorted(map(str, (tuple(r) for r in clean.collect()))) == sorted(str((i, t and t.replace(f"password = {OWN}", "[secret]").replace(OWN, "[secret]"), *rest)) for i, t, *rest in rows)
    found = secret_scan.scan(df, "text", "doc_id", "source", "doc_id").collect()
    assert sorted((str(r.doc_id), [s.kind for s in r.secrets]) for r in found) == [("1", []), ("1", []), ("1", ["assign"]), ("1", ["assign"]), ("None", []), ("None", ["random"])]


def test_pattern_matches_of_whole_tables(spark, tables):
    wanted = {}
    for d in pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist():
        spans, counts = [], []
        for order, (kind, (pattern, flags, group, least)) in enumerate(PATTERNS.items()):
            found = [m.span() for m in re.finditer(pattern, d["text"] or "", flags) if len(m[group]) >= least]
            spans += [(start, order, f"{kind}:{start}:{end}") for start, end in found]
            counts.append(len(found))
        joined = [s for *_, s in sorted(spans)]
        wanted[d["doc_id"]] = (*counts, hashlib.sha256(",".join(joined).encode()).hexdigest(), joined)
    rows = queries.find_secrets(spark, tables).collect()
    assert len(rows) == len(wanted)
    for r in rows:
        *digest, base = wanted[r.doc_id]
        assert [r.n_assign, r.n_access, r.n_hex, r.base_sha256] == digest and set(base) <= set(r.spans.split(",")) | {""}
