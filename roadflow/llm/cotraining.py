"""Scoring documents for quality with two classifiers that teach each other.

One sees only the text, the other only what is known about the page (its source,
language, size and layout). In each round, either labels the unlabelled documents it is surest of for
the other. These are chosen among all documents and summed up where they lie: a classifier learns from the means of a few large
groups of them, beside the labelled documents. The scores are calibrated on labelled documents held back from training and combined.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.text import chunks, small_batches

TEXT_BITS, PAGE_BITS = 12, 10
#: Groups into which the documents that a text or page classifier learns from are summed, for each class. Pages alike share a group.
GROUPS = 8, 256
#: Scores are counted by tenths of a logit, up to this many either way. A view is sure from odds of nine to one on.
PER_LOGIT, BINS, SURE = 10, 200, math.log(9)


@dataclass
class QualityModel:
    text: np.ndarray  # weights, the constant last
    page: np.ndarray
    combine: np.ndarray  # weights of the two scores, and the constant


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Shares of hashed byte trigrams (square roots, length one), a row for each text, in bounded pieces."""
    for _, data, starts in chunks(column):
        gram = np.zeros(len(data), np.uint32)
        if len(data) > 2:
            d = data.astype(np.uint32)
            gram[2:] = (d[:-2] << 16) | (d[1:-1] << 8) | d[2:]
        bins = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - TEXT_BITS)
        for at in range(0, len(starts) - 1, 256):
            s = starts[at : at + 257]
            row = np.repeat(np.arange(len(s) - 1), np.maximum(np.diff(s) - 2, 0))
            inner = np.arange(len(row)) + np.repeat(s[:-1] + 2 - np.concatenate([[0], np.cumsum(np.maximum(np.diff(s) - 2, 0))[:-1]]), np.maximum(np.diff(s) - 2, 0))
            counts = np.bincount((row << TEXT_BITS) | bins[inner], minlength=(len(s) - 1) << TEXT_BITS).reshape(len(s) - 1, -1)
            yield np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def page_features(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """A hashed indicator for each column's value; numbers count by their order of magnitude, null as a value of its own."""
    out = np.zeros((batch.num_rows, 1 << PAGE_BITS), np.float32)
    for i, name in enumerate(columns):
        size = lambda v: math.frexp(v)[1] if isinstance(v, (int, float)) and math.isfinite(v) else v
        at = [zlib.crc32(f"{i}={size(v)}".encode()) % (1 << PAGE_BITS) for v in batch[name].to_pylist()]
        out[np.arange(len(at)), at] = 1
    return out


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None, steps: int = 200, decay: float = 1e-5, rate: float = 0.3, mass: np.ndarray | None = None
) -> np.ndarray:
    """Logistic regression by gradient descent with adaptive steps; rows weigh by ``mass``, both classes the same in all."""
    weights = np.zeros(x.shape[1] + 1, np.float32) if start is None else start.copy()
    mass = np.ones(len(y)) if mass is None else mass
    each = np.where(y == 1, 0.5 / max(1e-9, mass[y == 1].sum()), 0.5 / max(1e-9, mass[y == 0].sum())) * mass
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = (each * (probability(x, weights) - y)).astype(np.float32)
        slope = np.append(error @ x, error.sum()).astype(np.float32) + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def views(batch: pa.RecordBatch, page: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The text and page features of a batch, in pieces of a few hundred rows, with the row that each piece starts from."""
    row = 0
    for x in text_features(batch["text"]):
        yield row, x, page_features(batch.slice(row, len(x)), page)
        row += len(x)


def outside(batch: pa.RecordBatch, sample: set[str]) -> np.ndarray:
    """Which rows of a batch do not belong to the labelled sample."""
    return np.array([key not in sample for key in batch["key"].to_pylist()], bool)


class Pool:
    """All documents outside the labelled sample, read anew from their table in each pass."""

    def __init__(self, docs: DataFrame, page: list[str], sample: set[str]):
        self.docs, self.page = docs, page
        self.sample = docs.sparkSession.sparkContext.broadcast(sample)  # at most as many keys as documents are drawn

    def surest(self, weights: list[np.ndarray], share: float, good: float) -> list[tuple[float, float]]:
        """For each view the scores (logits) below and above which it is surest: about ``share`` of the pool, of which ``good`` are good."""
        page, sample, shared = self.page, self.sample, self.docs.sparkSession.sparkContext.broadcast(weights)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, 2 * BINS + 1), np.int64)
            for batch in batches:
                own = outside(batch, sample.value)
                for row, *both in views(batch, page):
                    for v, x in enumerate(both):
                        at = np.round(logit(probability(x, shared.value[v])) * PER_LOGIT).astype(int)[own[row : row + len(x)]]
                        counts[v] += np.bincount(at + BINS, minlength=2 * BINS + 1)
            view, at = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({"view": view, "at": at - BINS, "n": counts[view, at]})

        found = self.docs.mapInArrow(count, "view long, at long, n long").groupBy("view", "at").agg(F.sum("n").alias("n")).collect()  # a row for each score
        cuts = []
        for v in (0, 1):
            scores = sorted((r["at"], r["n"]) for r in found if r["view"] == v)
            wanted = share * sum(n for _, n in scores)

            def cut(scores: list[tuple[int, int]], most: float, sign: int) -> float:
                last = sign * math.inf  # nothing is that sure
                for at, n in scores:
                    if most <= 0 or at * sign < SURE * PER_LOGIT:
                        break
                    last, most = at / PER_LOGIT, most - n
                return last

            cuts.append((cut(scores, wanted * (1 - good), -1), cut(scores[::-1], wanted * good, 1)))
        return cuts

    def taught(self, weights: list[np.ndarray], cuts: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """What each view learns from the other: mean features, class and number of documents of each group."""
        page, sample, shared = self.page, self.sample, self.docs.sparkSession.sparkContext.broadcast((weights, cuts))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, cuts = shared.value
            sums = [np.zeros((2 * n, len(w))) for n, w in zip(GROUPS, weights)]  # the last column counts
            for batch in batches:
                own = outside(batch, sample.value)
                for row, *both in views(batch, page):
                    kind = (both[1] @ np.arange(both[1].shape[1], dtype=np.float32)).astype(int)
                    groups = np.arange(row, row + len(kind)) % GROUPS[0], kind % GROUPS[1]
                    for v, x in enumerate(both):
                        score = np.round(logit(probability(x, weights[v])) * PER_LOGIT) / PER_LOGIT
                        label = np.where(score <= cuts[v][0], 0, np.where(score >= cuts[v][1], 1, -1))
                        rows = np.flatnonzero((label >= 0) & own[row : row + len(x)])
                        member = np.zeros((len(sums[1 - v]), len(rows)), np.float32)
                        member[label[rows] * GROUPS[1 - v] + groups[1 - v][rows], np.arange(len(rows))] = 1
                        sums[1 - v] += np.column_stack([member @ both[1 - v][rows], member.sum(1)])
            rows = [(v, g, zlib.compress(total.tobytes(), 1)) for v in (0, 1) for g, total in enumerate(sums[v]) if total[-1]]
            view, group, total = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(view, pa.int64()), pa.array(group, pa.int64()), pa.array(total, pa.binary())], names=["view", "group", "total"])

        def merge(part: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(zlib.decompress(t)) for t in part["total"].to_pylist())
            return pa.table({"view": part["view"][:1], "group": part["group"][:1], "total": [total.tobytes()]})

        schema = "view long, group long, total binary"
        found = self.docs.mapInArrow(add_up, schema).groupBy("view", "group").applyInArrow(merge, schema).collect()  # a row for each group
        out = []
        for v, w in enumerate(weights):
            groups = sorted((r["group"], np.frombuffer(r["total"])) for r in found if r["view"] == v)
            total = np.array([t for _, t in groups]).reshape(-1, len(w))
            out.append(((total[:, :-1] / total[:, -1:]).astype(np.float32), np.array([g // GROUPS[v] for g, _ in groups], int), total[:, -1]))
        return out


def co_train(labelled: tuple[np.ndarray, np.ndarray], label: np.ndarray, pool: Pool, rounds: int = 3, share: float = 0.1, trust: float = 0.3) -> QualityModel:
    """Train on labelled rows (0 or 1) and on what the views label for each other.

    A fifth of the labelled rows is held back to calibrate and combine the scores. In each round a view passes on ``share`` of the pool, split between the
    classes as the labels are; together these documents weigh ``trust`` times as much as the labelled ones.
    """
    held = np.arange(len(label)) % 5 == 0
    train = ~held if (~held).any() else held
    y = label[train]
    weights = [fit_logistic(x[train], y) for x in labelled]
    for _ in range(rounds):
        taught = pool.taught(weights, pool.surest(weights, share, y.mean()))
        for v, (means, classes, documents) in enumerate(taught):
            mass = np.concatenate([np.ones(len(y)), documents * trust * len(y) / max(1, documents.sum())])
            weights[v] = fit_logistic(np.concatenate([labelled[v][train], means]), np.concatenate([y, classes]), weights[v], 60, mass=mass)
    scores = np.stack([logit(probability(x[held], w)) for x, w in zip(labelled, weights)], 1)
    return QualityModel(*weights, fit_logistic(scores, label[held], steps=400, decay=1e-3, rate=0.05))


def fit(docs: DataFrame, text: str, page: list[str], key: str, labels: DataFrame, label: str, max_labelled: int = 4000) -> QualityModel | None:
    """Train on at most ``max_labelled`` labelled documents, drawn by a hash of their key, and on all others as the pool.

    ``labels`` has ``key`` and ``label`` (0 or 1; other values and null count as unlabelled; of several labels for a key, one counts). Of
    labelled documents that share a key, one is drawn; documents without a key are unlabelled. None without labels.
    """
    columns = [F.col(c).alias(f"page{i}") for i, c in enumerate(page)]
    rows = small_batches(docs).select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"), *columns)
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).cast("string").alias("key")).agg(F.max(label).cast("int").alias("label"))
    drawn = rows.select("key").join(known, "key").distinct().orderBy(F.xxhash64("key"), "key").limit(max_labelled)
    names = [f"page{i}" for i in range(len(page))]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, x, about in views(batch, names):
                whole = batch.slice(row, len(x))
                sparse = [pa.array([np.flatnonzero(r).astype("<u2").tobytes() for r in m], pa.binary()) for m in (x, about)]
                values = pa.array([r[r > 0].astype("<f2").tobytes() for r in x], pa.binary())
                yield pa.RecordBatch.from_arrays([whole["key"], whole["label"], sparse[0], values, sparse[1]], names=["key", "label", "bins", "values", "page"])

    sample = rows.join(F.broadcast(drawn), "key").dropDuplicates(["key"])
    found = sorted(sample.mapInArrow(features, "key string, label int, bins binary, values binary, page binary").collect())
    if not found:
        return None
    x, about = np.zeros((len(found), 1 << TEXT_BITS), np.float32), np.zeros((len(found), 1 << PAGE_BITS), np.float32)
    for i, r in enumerate(found):
        x[i, np.frombuffer(r.bins, "<u2")] = np.frombuffer(r["values"], "<f2")
        about[i, np.frombuffer(r.page, "<u2")] = 1
    return co_train((x, about), np.array([r.label for r in found]), Pool(rows, names, {r.key for r in found}))


def score(docs: DataFrame, text: str, page: list[str], model: QualityModel | None) -> DataFrame:
    """Add ``quality`` (0 to 1), ``text_quality`` and ``page_quality`` to every row, from its whole text.

    Null or empty texts have no trigrams and are scored by what else is known. Without a
    model all scores are null. Columns of these names are replaced.
    """
    added = ["quality", "text_quality", "page_quality"]
    kept = small_batches(docs).select(*[c for c in docs.columns if c not in added])
    if model is None:
        return kept.select("*", *[F.lit(None).cast("double").alias(c) for c in added])
    schema = T.StructType([*kept.schema, *[T.StructField(c, T.DoubleType()) for c in added]])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            a = np.concatenate([probability(x, m.text) for x in text_features(batch[text])])
            b = np.concatenate([probability(page_features(batch.slice(i, 4096), page), m.page) for i in range(0, batch.num_rows, 4096)])
            both = probability(np.stack([logit(a), logit(b)], 1), m.combine)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x.astype(float)) for x in (both, a, b))], names=schema.names)

    return kept.mapInArrow(run, schema)
