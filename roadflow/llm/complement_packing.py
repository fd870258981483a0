"""Packing documents whole into as few sequences as possible.

Only the lengths decide what fits together, and there are no more lengths than a sequence has tokens. So the
corpus is counted by length, these few counts are planned as patterns (sequences alike in their lengths), and each piece
finds its place from its number among the pieces of its length.

A pattern starts from the longest length left. The lengths, pairs and triples whose sum fills its gap exactly are looked up by that
sum, and taken as often as all of them are available. The rest goes, longest first, to the tightest gap that holds it. The
shortest pieces are held back for that, since without them the last long ones would leave gaps.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.text import small_batches
from roadflow.llm.tokenizer import worker_encoder
from roadflow.session import work_path


class Complements:
    """Finds lengths that are available and fill a gap exactly: one, two or three of them.

    Availability only falls, so a combination found used up is dropped from the index for good. A triple is indexed by its
    largest length and the sum of the other two.
    """

    def __init__(self, left: list[int]):
        self.left = left
        lengths = [n for n, count in enumerate(left) if count]
        self.pairs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for large in lengths:  # ascending: the pair with the largest length is tried first
            for small in lengths:
                if small > large or small + large >= len(left):
                    break
                self.pairs[small + large].append((large, small))
        self.largest = {gap: [n for n in lengths if n < gap] for gap in range(len(left))}

    def there(self, lengths: tuple[int, ...]) -> int:
        """How many times over these lengths are available."""
        return min(self.left[n] // times for n, times in Counter(lengths).items())

    def pair(self, gap: int, others: tuple[int, ...]) -> tuple[int, int] | None:
        found = self.pairs.get(gap, [])
        while found and not self.there(found[-1]):
            found.pop()
        return next((p for p in reversed(found) if self.there((*others, *p))), None)

    def fill(self, first: int, gap: int) -> tuple[int, ...] | None:
        """``first`` with the lengths that fill the gap beside it, or None."""
        if not gap:
            return (first,)
        if self.there((first, gap)):
            return first, gap
        if pair := self.pair(gap, (first,)):
            return first, *pair
        found = self.largest[gap]
        while found and not self.left[found[-1]]:
            found.pop()
        for n in reversed(found):
            if self.left[n] and (pair := self.pair(gap - n, (first, n))):
                return first, n, *pair
        return None


def plan(counts: dict[int, int], size: int, held_back: float = 0.1) -> list[tuple[int, dict[int, int]]]:
    """Patterns for all pieces, counted by length (1 to ``size``): how many sequences, and how often each holds a length.

    The shortest pieces, this share of all tokens, take no part in exact fills.
    """
    spare, short = int(held_back * sum(n * count for n, count in counts.items())), {}
    for n in sorted(counts):
        short[n] = min(counts[n], spare // n)
        spare -= n * short[n]
        if short[n] < counts[n]:
            break
    left = [counts.get(n, 0) - short.get(n, 0) for n in range(size + 1)]
    index, patterns = Complements(left), []
    for first in range(size, 0, -1):
        while left[first] and (lengths := index.fill(first, size - first)):
            times = index.there(lengths)
            for n in lengths:
                left[n] -= times
            patterns.append((times, dict(Counter(lengths))))
    for n, count in short.items():
        left[n] += count
    gaps: dict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)
    for n in range(size, 0, -1):
        while left[n]:
            gap = next((g for g in range(n, size) if gaps[g]), size)
            bins, held = gaps[gap].pop() if gap < size else (left[n], {})
            each = min(gap // n, left[n])
            filled = min(bins, left[n] // each)
            if filled < bins and gap < size:
                gaps[gap].append((bins - filled, held))
            gaps[gap - n * each].append((filled, held | {n: each}))
            left[n] -= filled * each
    return patterns + [p for group in gaps.values() for p in group]


def pieces(docs: DataFrame, text: str, key: str, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Every text's ids, closed by ``end_id``; longer ones cut so that only the first piece is short.

    ``part`` and ``nth`` number the pieces of a length within the task that made them.
    """
    spec = small_batches(docs).sparkSession.sparkContext.broadcast(tokenizer)
    out = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("tokens", T.BinaryType())])
    out = out.add("piece", "integer").add("start", "long").add("length", "integer").add("part", "integer").add("nth", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = worker_encoder(spec.value), TaskContext.get().partitionId(), [0] * (size + 1)
        close = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, tokens, places = [], [], []
            for row, ids in enumerate(encoder.encode_all(batch["text"].to_pylist())):
                ids += close
                ends = range((len(ids) // 4 - 1) % size + 1, len(ids) // 4 + 1, size)
                for piece, end in enumerate(ends):
                    start = max(0, end - size) if piece else 0
                    rows.append(row)
                    tokens.append(ids[start * 4 : end * 4])
                    places.append((piece, start, end - start, part, seen[end - start]))
                    seen[end - start] += 1
            columns = zip(*places) if places else [[]] * 5
            arrays = [batch["key"].take(pa.array(rows, pa.int32())), pa.array(tokens, pa.binary())]
            arrays += [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=out.names)
        encoder.memo.clear()

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, out)


def pack_whole(docs: DataFrame, text: str, key: str, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every text (null: empty) of ``docs``, closed by ``end_id``, into few sequences of at most ``size`` tokens.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file. Texts of up to ``size`` tokens stay whole; of a longer one only
    the first piece is shorter than ``size``. One row for each piece: the key column, ``piece`` (from 0), ``start`` (tokens of
    the text before it), ``tokens`` (little-endian unsigned 32-bit ids), ``sequence_id`` and ``offset`` (the piece's place in
    its sequence, without gaps). Repeated rows and keys are packed as rows of their own; other columns are left out.
    """
    spark = docs.sparkSession
    path, bases_path = work_path(spark, "pieces"), work_path(spark, "piece-numbers")
    pieces(docs, text, key, tokenizer, size, end_id).write.parquet(path)
    cut = spark.read.parquet(path)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = cut.groupBy("part", "length").agg(F.count("*").alias("n"))
    # Written, so that the join below broadcasts these numbers only if they are known to be small.
    counted.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")).write.parquet(bases_path)
    bases = spark.read.parquet(bases_path)
    counts = {r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows

    # From which piece of a length on a pattern takes them: the pattern's first sequence, pieces for each, and their offset.
    slots, taken, sequence = [], Counter(), 0
    for bins, lengths in plan(counts, size):
        offset = 0
        for n, each in lengths.items():
            slots.append((n << 48 | taken[n], sequence, each, offset))
            taken[n] += bins * each
            offset += n * each
        sequence += bins
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)  # a few for each length
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def find_place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table, length = shared.value, length.to_numpy(np.int64)
        wanted = (length << 48) + number.to_numpy(np.int64)
        first, sequence, each, offset = table[np.searchsorted(table[:, 0], wanted, "right") - 1].T
        number = wanted - first
        return pd.DataFrame({"sequence_id": sequence + number // each, "offset": offset + number % each * length})

    placed = cut.join(bases.drop("n"), ["part", "length"]).withColumn("place", find_place("length", F.col("base") + F.col("nth")))
    return placed.select(F.col("key").alias(key), "piece", "start", "tokens", "place.*")
