"""Packing documents into training sequences of a fixed number of tokens.

Documents keep their order. A dynamic program places the cuts between
sequences: a sequence costs its padding, plus a penalty if it ends within a
document, larger within a sentence. The best previous cut lies within one
sequence length, so a monotone queue gives it in constant time. Each Spark
partition is packed on its own, in batches of bounded size, without a shuffle.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadflow.llm.text import small_batches
from roadflow.llm.tokenizer import WordEncoder, worker_encoder

#: Costs in tokens of a cut at a sentence's end and within a sentence (at a document's end: none).
SENTENCE_CUT, INNER_CUT = 8, 32
#: Words whose ids a worker keeps. Workers outnumber an executor's cores, and each holds on to its memory.
MEMO_WORDS = 100_000


def best_cuts(ends: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Those of the ascending ``ends`` that close a sequence, at the least padding plus penalties.

    No gap between neighbouring ends (or before the first) may exceed ``size``;
    the last end always closes one.
    """
    ends_, penalties_ = [0, *ends.tolist()], [0, *penalties.tolist()]
    before, queue = [0] * len(ends_), deque([(0, 0)])  # (cost so far + position, index), ascending
    for i in range(1, len(ends_)):
        end = ends_[i]
        while ends_[queue[0][1]] < end - size:
            queue.popleft()
        least, before[i] = queue[0]
        value = least + size + penalties_[i]  # the cost so far is this less the position
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    cuts, i = [], len(ends_) - 1
    while i:
        cuts.append(ends_[i])
        i = before[i]
    return cuts[::-1]


def candidate_cuts(ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where cuts may lie, with penalties: document and sentence ends, and every ``step`` tokens."""
    penalty = np.full(len(ids) + 1, -1, np.int8)
    penalty[step::step] = INNER_CUT
    penalty[1:][closes[ids]] = SENTENCE_CUT
    penalty[doc_ends] = 0
    penalty[0] = -1
    penalty[-1] = max(penalty[-1], 0)
    at = np.flatnonzero(penalty >= 0)
    return at, penalty[at]


def add_texts(ids: np.ndarray, texts: pa.Array, encoder: WordEncoder, close: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` followed by the ids of every text, each closed by ``close``; and how many each text adds.

    Texts leave the column a few at a time, so that a worker holds a whole batch only as ids.
    """
    found, ends = bytearray(ids.tobytes()), [ids.nbytes]
    for at in range(0, len(texts), 256):
        for new in encoder.encode_all(texts.slice(at, 256).to_pylist()):
            found += new + close
            ends.append(len(found))
    return np.frombuffer(found, "<u4"), np.diff(ends) // 4


def pack(docs: DataFrame, text: str, key: str, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every text (null: empty) of ``docs``, each closed by ``end_id``, into sequences of ``size`` tokens.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file. One row
    for each piece of a document: the key column, ``start`` (tokens of the document before it),
    ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence, without gaps).
    Repeated rows and keys are packed as rows of their own; other columns are left out.
    """
    spec = small_batches(docs).sparkSession.sparkContext.broadcast(tokenizer)
    out = T.StructType(
        [docs.schema[key]]
        + [T.StructField("start", T.LongType()), T.StructField("tokens", T.BinaryType())]
        + [T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(spec.value, memo_words=MEMO_WORDS)
        closes = np.zeros(max(encoder.bytes_of) + 1, bool)
        closes[[i for i, b in encoder.bytes_of.items() if b.rstrip(b"\"')\n ")[-1:] in (b".", b"!", b"?") or b"\n" in b]] = True
        close = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        # What the last sequence of the batch before held: tokens, and each document's key, start and length.
        ids, keys, starts, totals, lengths = np.zeros(0, "<u4"), None, *[np.zeros(0, np.int64)] * 3

        def emit(last: bool):
            nonlocal ids, keys, starts, totals, lengths, sequence
            doc_ends = np.cumsum(lengths)
            cuts = np.array(best_cuts(*candidate_cuts(ids, doc_ends, closes, min(64, size)), size))
            done = cuts if last else cuts[:-1]
            end = int(done[-1]) if len(done) else 0
            begins = np.concatenate([[0], doc_ends[:-1]])
            at = np.union1d(begins[begins < end], np.concatenate([[0], done[:-1]])) if end else np.zeros(0, np.int64)
            doc, window = np.searchsorted(doc_ends, at, "right"), np.searchsorted(done, at, "right")
            spans = np.append(at, end).astype(np.int64) * 4
            batch = [
                keys.take(pa.array(doc)),
                pa.array(at - begins[doc] + starts[doc]),
                pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(spans), pa.py_buffer(ids)]).cast(pa.binary()),
                pa.array(totals[doc]),
                pa.array(sequence + window),
                pa.array(at - np.concatenate([[0], done])[window]),
            ]
            sequence += len(done)
            first = int(np.searchsorted(doc_ends, end, "right"))  # the first document with tokens left
            cut = end - int(begins[first]) if first < len(begins) else 0
            ids, keys, starts, totals, lengths = ids[end:].copy(), keys.slice(first), starts[first:].copy(), totals[first:], lengths[first:].copy()
            if len(starts):
                starts[0] += cut
                lengths[0] -= cut
            return pa.RecordBatch.from_arrays(batch, names=out.names)

        for batch in batches:
            if not batch.num_rows:
                continue
            ids, n = add_texts(ids, batch[text], encoder, close)
            keys = batch[key] if keys is None else pa.concat_arrays([keys, batch[key]])
            starts, totals, lengths = np.concatenate([starts, np.zeros(len(n), np.int64)]), np.concatenate([totals, n]), np.concatenate([lengths, n])
            yield emit(False)
        encoder.memo.clear()
        if len(ids):
            yield emit(True)

    return docs.select(key, text).mapInArrow(run, out)
