"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets count as one. MinHash bands then gather candidates, with so
many bands that a pair at the threshold is missed with a chosen small probability. Within a
group of candidates, signatures are compared batch by batch: a pair is given up as soon as
its similarity lies below the threshold with near certainty, and pairs that survive are compared on
their full sets.

Groups of candidates are worked on in blocks. In a group of several blocks, each document's distance from
one pivot bounds its distance from the others (Jaccard distance is a metric), so documents linked with the
pivot are compared only with those that are not, and only at similar distances.

Tables that grow with the documents are joined by merging: broadcasts of them would pass through Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.components import components
from roadflow.llm.text import BASE, SpanHasher, chunks, mix, powers, small_batches

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Rows of a band, values compared at a time, documents of a block, and width of a ring around the pivot.
BAND_ROWS, BATCH, BLOCK, RING = 6, 32, 384, 0.05


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles of ``words`` words, A-Z in lower case.

    A shorter text is one shingle, a text without words has none.
    """
    for _, data, starts in chunks(column):
        yield from _shingle_sets(LOWER[data], starts, words)


def _shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> Iterator[np.ndarray]:
    inside = ~SPACE[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    edges = starts[(starts > 0) & (starts < len(data))]
    fresh[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(fresh), np.flatnonzero(ends) + 1
    hashes = SpanHasher(data)(begin, end) if len(data) else np.zeros(0, np.uint64)
    weights = powers(BASE, words + 1)[1:]
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words if len(grams) else 0):
        grams += hashes[i : i + len(grams)] * weights[i]
    grams = mix(grams)
    of = np.searchsorted(begin, starts)
    for a, b in zip(of[:-1].tolist(), of[1:].tolist()):
        if b - a >= words:
            found = np.sort(grams[a : b - words + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield mix((hashes[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else hashes[:0]


def band_count(threshold: float, miss: float) -> int:
    """Bands with which a pair at ``threshold`` shares none with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - threshold**BAND_ROWS))


def least_matches(threshold: float, miss: float, values: int) -> list[int]:
    """For each batch so far, the fewest equal values that leave a chance above ``miss`` of reaching the threshold.

    The posterior of the similarity after m of n equal values, from a uniform prior, is Beta(m + 1, n - m + 1).
    """
    out = []
    for n in range(BATCH, values + 1, BATCH):
        tail, m = 0.0, -1
        while tail <= miss:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def signatures(docs: DataFrame, text: str, key: str, words: int, bands: int) -> DataFrame:
    """Each document's set size, two hashes of the whole set, its bands and its MinHash values (16 bits of each)."""
    rng = np.random.default_rng(7)
    a = rng.integers(0, 1 << 32, bands * BAND_ROWS, np.uint32)[:, None] | np.uint32(1)
    b = rng.integers(0, 1 << 32, bands * BAND_ROWS, np.uint32)[:, None]
    weights = powers(BASE, BAND_ROWS + 1)[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, one, two, band, values = [], [], [], [], []
            for s in shingle_sets(batch["text"], words):
                size.append(len(s))
                one.append(int(s.sum().view(np.int64)) if len(s) else 0)
                two.append(int(mix(s).sum().view(np.int64)) if len(s) else 0)
                if not len(s):
                    band.append([])
                    values.append(b"")
                    continue
                short = (s >> np.uint64(32)).astype(np.uint32)
                least = np.full(len(a), 0xFFFFFFFF, np.uint32)
                for at in range(0, len(short), 2048):
                    np.minimum(least, (a * short[at : at + 2048] + b).min(1), out=least)
                rows = least.reshape(bands, BAND_ROWS).astype(np.uint64)
                band.append(mix((rows * weights).sum(1) + np.arange(bands, dtype=np.uint64) * BASE).view(np.int64))
                values.append(least.astype("<u2").tobytes())
            arrays = [batch["key"], pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(band, pa.list_(pa.int64())), pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "n", "one", "two", "bands", "signature"])

    schema = "key long, n long, one long, two long, bands array<long>, signature binary"
    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)


class Forest:
    """Components of a few nodes; each is named by its smallest."""

    def __init__(self, size: int):
        self.of = np.arange(size)

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.of[a], self.of[b]))
        self.of[self.of == high] = low


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    at = np.searchsorted(a, b)
    shared = int((a[np.minimum(at, len(a) - 1)] == b).sum())
    return shared, len(a) + len(b) - shared


def block_links(rows: pa.Table, percent: int, least: list[int], sides: bool) -> list[tuple[int, int]]:
    """Links that connect whatever is linked within a block; with ``sides``, only pairs across its two sides are compared."""
    n = rows["n"].to_numpy()
    sets = [np.frombuffer(s, "<u8") for s in rows["shingles"].to_pylist()]
    values = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2").reshape(len(n), -1)
    side = rows["side"].to_numpy()
    forest, links = Forest(len(n)), []
    for i in range(len(n) - 1):
        j = np.arange(i + 1, len(n))
        j = j[(forest.of[j] != forest.of[i]) & (100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])) & ((side[j] != side[i]) | (not sides))]
        matches = np.zeros(len(j), np.int64)
        for batch, need in enumerate(least):
            span = slice(batch * BATCH, (batch + 1) * BATCH)
            matches += (values[j, span] == values[i, span]).sum(1)
            j, matches = j[matches >= need], matches[matches >= need]
        for other in j[np.argsort(-matches, kind="stable")]:
            if forest.of[other] != forest.of[i]:
                shared, union = similarity(sets[i], sets[other])
                if 100 * shared >= percent * union:
                    forest.join(i, other)
                    links.append((i, int(other)))
    return links


def near_duplicates(docs: DataFrame, text: str, key: str, words: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Each document's shingle count and component: documents linked at ``percent`` of Jaccard similarity or more.

    ``key`` is a unique whole number. Returns key, n_shingles and component_id, the smallest key that links
    reach. Documents without words (null and empty texts too) have no shingle and stand alone.
    ``miss`` bounds the chance of missing a link at the threshold, in the search and in each comparison.
    """
    docs, bands = small_batches(docs), band_count(percent / 100, miss)
    bands += -bands % (BATCH // 2)  # so that signatures are whole batches
    least = least_matches(percent / 100, miss, bands * BAND_ROWS)
    signed = signatures(docs, text, key, words, bands).checkpoint()
    same = ["one", "two", "n"]
    # Written out, so that the join below has a shuffle on either side and a large group of copies can be split.
    classes = signed.where("n > 0").groupBy(same).agg(F.min("key").alias("rep")).checkpoint()
    members = signed.select("key", *same).join(classes.hint("merge"), same, "left").select("key", "n", F.coalesce("rep", "key").alias("rep")).checkpoint()

    # Candidates: whatever shares a band with others, gathered into groups by way of the band's smallest key.
    reps = signed.join(classes.select(F.col("rep").alias("key")).hint("merge"), "key")
    banded = reps.select("key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("key").alias("hub"), F.count("*").alias("size")).where("size > 1").select("band", "hub").checkpoint()
    groups = components(banded.join(hubs.hint("merge"), "band").select(F.col("hub").alias("a"), F.col("key").alias("b")))
    groups = groups.withColumnsRenamed({"node": "key", "component": "group"}).checkpoint()
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    # Full sets of the candidates alone.
    placed = groups.join(sizes.hint("merge"), "group").join(signed.select("key", "n", "signature").hint("merge"), "key")
    found = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).join(placed.hint("merge"), "key")
    columns = ["group", "blocks", "key", "n", "signature"]
    full = T.StructType([T.StructField("group", T.LongType()), T.StructField("blocks", T.IntegerType()), T.StructField("key", T.LongType()), T.StructField("n", T.LongType()), T.StructField("signature", T.BinaryType()), T.StructField("shingles", T.BinaryType())])

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.astype("<u8").tobytes() for s in shingle_sets(batch["text"], words)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), sets], names=full.names)

    sets = found.select("text", *columns).mapInArrow(with_sets, full).checkpoint()

    # Within blocks, each with its group's pivot.
    def inside(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")  # the pivot is the smallest
        keys, pivot = rows["key"].to_numpy(), np.frombuffer(rows["shingles"][0].as_py(), "<u8")
        links = block_links(rows, percent, least, False)
        if rows["blocks"][0].as_py() > 1:
            alike = [similarity(pivot, np.frombuffer(s, "<u8")) for s in rows["shingles"].to_pylist()]
        else:
            alike = [(1, 1)] * len(keys)
        a = [int(keys[i]) for i, _ in links] + keys.tolist()
        b = [int(keys[j]) for _, j in links] + keys.tolist()
        distance = [0.0] * len(links) + [1 - s / u for s, u in alike]
        near = [True] * len(links) + [100 * s >= percent * u for s, u in alike]
        return pa.table({"a": a, "b": b, "distance": distance, "near": near})

    block = F.when(F.col("key") == F.col("group"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("key"), "blocks").cast("int")))
    dealt = sets.withColumn("side", F.lit(0)).withColumn("block", F.explode(block))
    local = dealt.groupBy("group", "block").applyInArrow(inside, "a long, b long, distance double, near boolean").checkpoint()
    links = local.where("a < b").select("a", "b")

    # Across the blocks of large groups: rings around the pivot, in blocks again.
    far = local.where("a = b").select(F.col("a").alias("key"), "distance", "near").dropDuplicates(["key"])
    ringed = groups.join(sizes.where("blocks > 1").hint("merge"), "group").join(far.hint("merge"), "key")
    ringed = ringed.select("group", "key", "near", F.floor(F.col("distance") / RING).cast("int").alias("ring")).checkpoint()
    ring = ["group", "near", "ring"]
    parts = ringed.groupBy(ring).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).checkpoint()
    ringed = ringed.join(parts.hint("merge"), ring).select(*ring, "key", F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part"))
    parts = parts.select(*ring, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    name = F.struct("near", "ring", "part")
    left, right = (parts.select("group", name.alias(c)) for c in ("x", "y"))
    reach = 1 - percent / 100
    pairs = left.join(right.hint("merge"), "group").where(
        (F.col("x") <= F.col("y")) & ~(F.col("x.near") & F.col("y.near")) & ((F.abs(F.col("x.ring") - F.col("y.ring")) - 1) * RING <= reach)
    )
    pairs = pairs.select("group", "x", "y", F.explode(F.when(F.col("x") == F.col("y"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))).alias("side"))
    pairs = pairs.withColumn("at", F.when(F.col("side") == 0, F.col("x")).otherwise(F.col("y")))
    across = ringed.select("group", name.alias("at"), "key").join(pairs.hint("merge"), ["group", "at"]).join(sets.select("key", "n", "signature", "shingles").hint("merge"), "key")

    def between(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy()
        found = block_links(rows, percent, least, len(set(rows["side"].to_pylist())) > 1)
        return pa.table({"a": pa.array([int(keys[i]) for i, _ in found], pa.int64()), "b": pa.array([int(keys[j]) for _, j in found], pa.int64())})

    links = links.unionByName(across.groupBy("group", "x", "y").applyInArrow(between, "a long, b long"))
    linked = components(links).withColumnRenamed("node", "rep")
    return members.join(linked.hint("merge"), "rep", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "rep").alias("component_id"))
