"""BPE encoding through a compiled lexicon of the corpus's frequent words.

The most frequent words, counted over the whole corpus, are compiled into a
minimal acyclic transducer: words share prefixes and suffixes, and the outputs
along a word's path add up to its number, which gives its ids. Every executor
fetches the compiled file once and its workers map it into memory. Words that the
lexicon lacks are merged as the tokenizer does, so the ids are always exact.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.text import small_batches
from roadflow.llm.tokenizer import WordEncoder, worker_encoder


def minimal_automaton(words: Iterable[bytes]) -> tuple[list[dict[int, int]], list[bool], int]:
    """Arcs and final marks of the smallest acyclic automaton of ascending distinct words, and its start."""
    arcs: list[dict[int, int]] = []
    final: list[bool] = []
    known: dict[tuple, int] = {}
    path: list[tuple[dict[int, int], bool]] = [({}, False)]  # unfinished states along the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            state, ends = path.pop()
            key = (ends, *state.items())
            if key not in known:
                known[key] = len(arcs)
                arcs.append(state)
                final.append(ends)
            path[-1][0][last[len(path) - 1]] = known[key]

    for word in words:
        shared = len(os.path.commonprefix([word, last]))
        close(shared)
        path += [({}, False) for _ in range(len(word) - shared)]
        path[-1] = (path[-1][0], True)
        last = word
    close(0)
    arcs.append(path[0][0])
    final.append(path[0][1])
    return arcs, final, len(arcs) - 1


def compile_lexicon(ids_of: dict[bytes, bytes]) -> dict[str, np.ndarray]:
    """The transducer of non-empty words as arrays, with each word's ids.

    Bytes that words use are numbered from 1 by ``column``. From state s, a byte leads to
    target[s, column] (-1: to no word) and adds add[s, column] to the word's number.
    """
    words = sorted(ids_of)
    arcs, final, start = minimal_automaton(words)
    letters = sorted(set(b"".join(words)))
    column = np.zeros(256, np.int32)
    column[letters] = np.arange(1, len(letters) + 1)
    target = np.full((len(arcs), len(letters) + 1), -1, np.int32)
    add = np.zeros_like(target)
    count = np.zeros(len(arcs), np.int64)  # words that can be read from a state; its arcs lead to earlier states
    for s, out in enumerate(arcs):
        at, to = column[list(out)], list(out.values())  # ascending, since words came in order
        below = np.cumsum([int(final[s]), *count[to]])
        target[s, at], add[s, at], count[s] = to, below[:-1], below[-1]
    ids = [ids_of[w] for w in words]
    return {
        "column": column,
        "target": target,
        "add": add,
        "final": np.array(final),
        "start": np.array([start]),
        "ids": np.frombuffer(b"".join(ids), np.uint8),
        "spans": np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]),
    }


class Lexicon:
    """A compiled lexicon, mapped into memory from a file of named arrays."""

    def __init__(self, path: str):
        self.arrays = {}
        with open(path, "rb") as f:
            while f.peek(1):
                name = f.readline().decode().strip()
                shape, _, dtype = (np.lib.format.read_magic(f), *np.lib.format.read_array_header_1_0(f))[1:]
                self.arrays[name] = np.memmap(path, dtype, "r", f.tell(), shape) if shape[0] else np.zeros(0, dtype)
                f.seek(self.arrays[name].nbytes, 1)

    @staticmethod
    def write(arrays: dict[str, np.ndarray], path: str) -> None:
        with open(path, "wb") as f:
            for name, a in arrays.items():
                f.write(f"{name}\n".encode())
                np.lib.format.write_array(f, np.ascontiguousarray(a), (1, 0))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1: all words walk through the transducer side by side."""
        a = self.arrays
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        state = np.full(len(words), a["start"][0], np.int64)
        number = np.zeros(len(words), np.int64)
        left = len(words) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        alive = np.arange(len(words))
        for step, n in enumerate(left):
            alive = alive[: np.searchsorted(alive, n)]  # longest words come first
            at = state[alive], a["column"][data[starts[alive] + step]]
            number[alive] += a["add"][at]
            state[alive] = a["target"][at]
            alive = alive[state[alive] >= 0]
            if not len(alive):
                break
        number[(state < 0) | ~a["final"][state]] = -1
        out = np.empty(len(words), np.int64)
        out[order] = number
        return out

    def __call__(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word as bytes, or None for words it lacks."""
        numbers = self.numbers([w.encode() for w in words])
        ids, spans = self.arrays["ids"], self.arrays["spans"]
        starts, ends = spans[numbers].tolist(), spans[numbers + 1].tolist()
        data = memoryview(ids)
        return [bytes(data[s:e]) if n >= 0 else None for n, s, e in zip(numbers.tolist(), starts, ends)]


@lru_cache(maxsize=1)
def mapped(path: str) -> Lexicon:
    return Lexicon(path)


def frequent_words(docs: DataFrame, text: str, tokenizer: str, size: int, max_chars: int = 64) -> DataFrame:
    """The most frequent words of all texts with their counts: those above a count that ``size`` words at most reach.

    Words that occur once or have over ``max_chars`` characters are left to merging. Counts are summed in each task before the shuffle.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(spec.value)
        for batch in batches:
            counts: Counter = Counter()
            for t in batch[text].to_pylist():
                counts.update(encoder.words(t or "") or ())
            words = [w for w in counts if len(w) <= max_chars]
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([counts[w] for w in words], pa.int64())})

    counted = docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").checkpoint()
    # A top-k sort would send that many rows of every partition to the driver; the counts of counts are few.
    least, total = 1 << 62, 0
    for r in sorted(counted.groupBy("n").agg(F.count("*").alias("words")).collect(), reverse=True):
        total += r.words
        if total > size:
            break
        least = r.n
    return counted.where(F.col("n") >= least)


def build_lexicon(docs: DataFrame, text: str, tokenizer: str, size: int = 50_000) -> str:
    """Compile the ``size`` most frequent words and hand the file to all executors; returns its name there.

    At most ``size`` words reach the driver, whatever the corpus.
    """
    encoder = WordEncoder(tokenizer)
    words = [r.word for r in frequent_words(docs, text, tokenizer, size).collect()]
    encoder.learn(words)
    folder = tempfile.mkdtemp(prefix="lexicon-")
    path = os.path.join(folder, f"{os.path.basename(folder)}.bin")
    Lexicon.write(compile_lexicon({w.encode(): encoder.memo[w] for w in words}), path)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, text: str, tokenizer: str, lexicon: str) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit) of every text and ``decoded``, the text they decode to.

    A null or empty text has no ids and decodes to the empty string. Columns
    of ``docs`` named ``ids`` or ``decoded`` are replaced; its text column is left out.
    """
    kept = small_batches(docs).select(text, *[c for c in docs.columns if c not in (text, "ids", "decoded")])
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = T.StructType([*kept.schema[1:], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(spec.value, mapped(SparkFiles.get(lexicon)))
        parts = np.zeros(max(encoder.bytes_of) + 1, object)
        parts[:] = b""
        for i, b in encoder.bytes_of.items():
            parts[i] = b
        for batch in batches:
            ids = list(encoder.encode_all(batch.column(0).to_pylist()))
            decoded = [b"".join(parts[np.frombuffer(i, "<u4")]).decode("utf-8", "replace") for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=schema.names)
        encoder.memo.clear()

    return kept.mapInArrow(run, schema)
