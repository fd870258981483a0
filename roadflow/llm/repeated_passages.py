"""Removing passages that occur more than once in a corpus, by suffix arrays over its shards.

Every string of ``length`` bytes has one anchor, the smallest hash of its shorter
substrings (the rightmost of equal ones), so equal strings have equal anchors. Neighbouring strings
with one anchor form a stretch. Stretches are counted by anchor and content: copies collapse
into one, and only anchors with several different stretches need sorting. Those are dealt to shards, where
a suffix array and its common prefixes show which strings occur again. An anchor whose different stretches
exceed a shard is crowded: each of its strings counts as a stretch of its own, so that no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.ordering import unique_ids
from roadflow.llm.suffix_array import permuted_prefixes, suffix_array
from roadflow.llm.text import SpanHasher, chunks, small_batches, text_bytes

#: Bytes of a shard.
SHARD = 2_000_000
#: Crowded anchors at most: they hold more than so small a part of all text each, so their list stays below 32 MB.
CROWDED = 4_000_000
#: Low bits of a hash give way to the position, counted down, to find the rightmost of equal ones.
POSITION = np.uint64((1 << 31) - 1)


def stretches(data: np.ndarray, starts: np.ndarray, length: int, crowded: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """For the documents in ``data``: each stretch's first and last start, and hashes of its anchor and its content.

    A stretch is identified by both, and by where its anchor lies in it. Those of ``crowded`` anchors are
    broken into single strings.
    """
    gram = length - length * 5 // 8 + 1
    window = length - gram + 1
    at = np.arange(len(data) - gram + 1)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    hasher = SpanHasher(data)
    least = (hasher(at, at + gram) & ~POSITION) | (POSITION - at.astype(np.uint64))
    step = 1
    while step * 2 <= window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < window:
        least = np.minimum(least[: len(least) - (window - step)], least[window - step :])
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(starts) >= length
    np.add.at(inside, starts[:-1][long], 1)
    np.add.at(inside, starts[1:][long] - length + 1, -1)
    valid = np.flatnonzero(np.cumsum(inside[: len(least)]))
    if not len(valid):
        return (np.zeros(0, np.int64),) * 4
    anchor = (POSITION - (least[valid] & POSITION)).astype(np.int64)
    fresh = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    first, last, anchor = valid[fresh], valid[np.append(fresh[1:], len(valid)) - 1], anchor[fresh]
    name = hasher(anchor, anchor + gram).view(np.int64)
    if crowded is not None and len(crowded):
        strings = np.where(np.isin(name, crowded), last - first + 1, 1)
        at = np.repeat(np.arange(len(first)), strings)
        first = first[at] + np.arange(len(at)) - np.repeat(np.cumsum(strings) - strings, strings)
        last, anchor, name = np.where(strings[at] > 1, first, last[at]), anchor[at], name[at]
    content = hasher(first, last + length) + (anchor - first).astype(np.uint64)
    return first, last, name, content.view(np.int64)


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """In each part, where strings of ``length`` bytes start that also start elsewhere in these parts."""
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"\xff".join(parts), np.uint8)  # no UTF-8 text holds this byte
    before, prefix = permuted_prefixes(data, suffix_array(data), int(sizes.max()) + 1, length)
    found = np.flatnonzero(prefix >= length)
    again = np.zeros(len(data), bool)
    again[found] = again[before[found]] = True
    starts = np.cumsum(sizes + 1) - sizes - 1
    return [np.flatnonzero(again[s : s + n - length + 1]) for s, n in zip(starts, sizes)]  # none that run into the next part


def runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.concatenate([[0], cut + 1])], starts[np.append(cut, len(starts) - 1)]


def repeated_runs(docs: DataFrame, text: str, key: str, length: int) -> DataFrame:
    """For each document with strings that occur elsewhere: ``key`` and ``runs``, the first and last starts of runs of them."""
    stretch = "anchor long, content long"
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch], crowded: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []
        for batch in chain(batches, [None]):  # copies are summed before the shuffle, about a million stretches at a time
            if batch is not None:
                keys = batch["key"].to_numpy()
                for row, data, starts in chunks(batch["text"]):
                    first, last, anchor, content = stretches(data, starts, length, crowded)
                    if crowded is not None:
                        first, last, anchor, content = (x[np.isin(anchor, crowded)] for x in (first, last, anchor, content))
                    found.append((anchor, content, keys[row + np.searchsorted(starts, first, "right") - 1], last - first + length))
                if sum(len(x[0]) for x in found) < 1_000_000:
                    continue
            if not found:
                continue
            anchor, content, key, size = (np.concatenate(x) for x in zip(*found))
            found = []
            order = np.lexsort((key, content, anchor))
            anchor, content = anchor[order], content[order]
            fresh = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])])[: len(anchor)])
            copies = np.diff(np.append(fresh, len(anchor)))
            packed = np.minimum(copies, 2) << 48 | size[order][fresh]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[fresh], content[fresh], key[order][fresh], packed)], names=["anchor", "content", "key", "packed"])

    seen = texts.mapInArrow(count, f"{stretch}, key long, packed long").repartition("anchor")
    seen = seen.groupBy("anchor", "content").agg(F.sum(F.shiftright("packed", 48)).alias("copies"), F.min("key").alias("key"), F.min(F.col("packed").bitwiseAND((1 << 48) - 1)).alias("size"))
    same = Window.partitionBy("anchor")
    seen = seen.withColumn("different", F.min("content").over(same) != F.max("content").over(same))
    seen = seen.where("different or copies > 1").checkpoint()

    # Strings of crowded anchors are counted one by one; equal ones have the same anchor at the same place.
    sorting = seen.where("different")
    total = sorting.agg(F.sum("size")).first()[0] or 0
    heavy = sorting.groupBy("anchor").agg(F.sum("size").alias("size")).where(F.col("size") > max(SHARD, total // CROWDED)).select("anchor")
    crowded = np.sort(np.array([r.anchor for r in heavy.collect()], np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(crowded)
    if len(crowded):
        sorting = sorting.join(F.broadcast(heavy), "anchor", "left_anti")

    # The text of one copy of each stretch that needs sorting.
    shards = max(1, -(-(sorting.agg(F.sum("size")).first()[0] or 0) // SHARD))
    wanted = sorting.groupBy(F.col("key").alias("_key")).agg(F.sort_array(F.collect_list(F.struct("anchor", "content", "copies"))).alias("_wanted"))
    at_text = docs.columns.index(text)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["_wanted"].is_valid())
            asked = batch["_wanted"]
            for row, data, starts in chunks(batch.column(at_text)):
                first, last, anchor, content = stretches(data, starts, length)
                at = np.searchsorted(first, starts)
                out = []
                for i, ask in enumerate(asked.slice(row, len(starts) - 1)):
                    here = {(a, c): (f, e) for a, c, f, e in zip(*(x[at[i] : at[i + 1]].tolist() for x in (anchor, content, first, last)))}
                    ask = ask.values
                    for a, c, n in zip(*(ask.field(k).to_pylist() for k in range(3))):
                        f, e = here[a, c]
                        out.append((a, c, n, data[f : e + length].tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["anchor", "content", "copies", "part"])

    # Joined in the same form as in remove_repeats, so that Spark shuffles the texts once for both.
    parts = docs.join(wanted, docs[key] == F.col("_key"), "left").mapInArrow(fetch, f"{stretch}, copies long, part binary")

    def sort_shard(rows: pa.Table) -> pa.Table:
        found = [np.arange(len(p) - length + 1) if n > 1 else s for p, n, s in zip(rows["part"].to_pylist(), rows["copies"].to_pylist(), repeated_starts(rows["part"].to_pylist(), length))]
        some = [i for i, s in enumerate(found) if len(s)]
        spans = [[int(x) for pair in zip(*runs(found[i])) for x in pair] for i in some]
        kept = rows.select(["anchor", "content"]).take(pa.array(some, pa.int64()))
        return kept.append_column("spans", pa.array(spans, pa.list_(pa.int64())))

    verdict = f"{stretch}, spans array<long>"
    sorted_ = parts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(sort_shard, verdict)
    alike = seen.where("not different").select("anchor", "content", F.array(F.lit(0).cast("long"), F.col("size") - length).alias("spans"))
    repeated = sorted_.unionByName(alike)
    if len(crowded):
        strings = texts.mapInArrow(lambda batches: count(batches, shared.value), f"{stretch}, key long, packed long")
        strings = strings.groupBy("anchor", "content").agg(F.sum(F.shiftright("packed", 48)).alias("copies")).where("copies > 1")
        repeated = repeated.unionByName(strings.select("anchor", "content", F.array(F.lit(0).cast("long"), F.lit(0).cast("long")).alias("spans")))

    # Back to every copy.
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for row, data, starts in chunks(batch["text"]):
                first, _, anchor, content = stretches(data, starts, length, shared.value)
                doc = np.searchsorted(starts, first, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, content, keys[row + doc], first - starts[doc])], names=["anchor", "content", "key", "first"])

    places = texts.mapInArrow(locate, f"{stretch}, key long, first long").join(repeated, ["anchor", "content"])
    return places.select("key", F.transform("spans", lambda s: s + F.col("first")).alias("runs")).groupBy("key").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def covered(runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal byte ranges under strings whose first and last starts alternate in ``runs``."""
    first, last = runs[::2], runs[1::2]
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(last[order] + length)
    cut = np.flatnonzero(first[1:] > end[:-1]) + 1
    return first[np.concatenate([[0], cut])], end[np.append(cut - 1, len(end) - 1)]


def remove_repeats(docs: DataFrame, text: str, key: str, length: int = 200, as_text: bool = False) -> DataFrame:
    """Every document with the bytes removed that lie under a string of ``length`` bytes occurring anywhere else.

    All occurrences go, in the same document too; strings never cross documents. ``key`` is a whole number; if rows repeat it or have none,
    they are told apart by numbers of their own. Other columns may have any name.
    Adds ``kept`` (the remaining UTF-8 bytes, joined; with ``as_text`` a string, without characters cut in two), ``n_bytes``, ``n_removed`` and ``removed`` (start
    and end of each removed range). A null text counts as empty and has nothing removed. Columns of these
    names are replaced.
    """
    added = ("kept", "n_bytes", "n_removed", "removed")
    names = [c for c in docs.columns if c not in added]
    text, key = f"c{names.index(text)}", f"c{names.index(key)}"
    docs = unique_ids(small_batches(docs).select(names).toDF(*[f"c{i}" for i in range(len(names))]), key, "own")
    key = "own"
    runs_of = repeated_runs(docs, text, key, length)
    joined = docs.join(runs_of.select(F.col("key").alias("_key"), F.col("runs").alias("_runs")), docs[key] == F.col("_key"), "left").drop("_key")
    ranges = "array<struct<start:long,end:long>>"
    out = docs.limit(0).selectExpr("*", "'' kept" if as_text else "binary('') kept", "0L n_bytes", "0L n_removed", f"cast(array() as {ranges}) removed").schema
    at = docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            data, starts = text_bytes(batch.column(at))
            kept, removed = [], []
            for i, found in enumerate(batch["_runs"]):
                own = data[starts[i] : starts[i + 1]]
                start, end = covered(found.values.to_numpy(), length) if found.is_valid else (np.zeros(0, np.int64),) * 2
                edges = [0, *np.stack([start, end], 1).ravel().tolist(), len(own)]
                kept.append(b"".join(own[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in zip(edges[1:-1:2], edges[2:-1:2])])
            size = np.diff(starts)
            n_removed = size - [len(k) for k in kept]
            if as_text:
                kept = [k.decode("utf-8", "ignore") for k in kept]
            arrays = [pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(size), pa.array(n_removed, pa.int64()), pa.array(removed, kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=out.names)

    return joined.mapInArrow(cut, out).drop("own").toDF(*names, *added)
