"""Which languages a text is written in, and in what proportions.

Character trigrams are counted for each language over labelled texts. A text is then a
mixture: each word comes from one of its languages, and
expectation-maximisation estimates their shares from the words' trigram
likelihoods. Languages are left out one by one, smallest share first, and the set with the best
penalised likelihood wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.text import chunks, small_batches

BITS = 16  # trigrams are counted in 2^16 bins
#: Letters in lower case; bytes of other alphabets as they are; all else a gap between words.
FOLD = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray  # a row for each bin, a column for each language


def word_trigrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bins at every byte of the texts' words, where the words start, and each word's text."""
    folded = FOLD[data]
    letter = folded != 32
    before = np.concatenate([[False], letter[:-1]]) if len(letter) else letter
    inner = starts[(starts > 0) & (starts < len(data))]
    before[inner] = False  # words end with their row
    prev = np.where(before, np.concatenate([[32], folded[:-1]]) if len(folded) else folded, 32).astype(np.uint32)
    prev2 = np.where(before & np.concatenate([[False], before[:-1]]), np.concatenate([[32, 32], folded[:-2]])[: len(folded)], 32) if len(folded) else folded
    gram = (prev2.astype(np.uint32) << 16) | (prev << 8) | folded
    bins = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    begins = np.flatnonzero(letter & ~before)
    bins = bins[letter]
    rows = np.searchsorted(starts, begins, "right") - 1
    return bins, (np.cumsum(letter) - 1)[begins], rows


def fit(docs: DataFrame, text: str, lang: str, max_rows: int = 40_000) -> LanguageModel:
    """Learn from about ``max_rows`` labelled texts at most, drawn by a hash of the text, whole texts each.

    Rows without label or text are left out. Counts are summed in Spark; at most 2^16 for
    each language reach the driver.
    """
    labelled = small_batches(docs).where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    # The same number of rows from each language, or all it has.
    each = max_rows / len(languages)
    share = F.coalesce(*[F.when(F.col("lang") == name, F.lit(min(1.0, each / n))) for name, n in sizes.items()])
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << BITS), np.int64)
        for batch in batches:
            label = np.array([languages.index(x) for x in batch["lang"].to_pylist()], np.int64)
            for row, data, starts in chunks(batch["text"]):
                bins, words, rows = word_trigrams(data, starts)
                of = np.repeat(label[row + rows], np.diff(np.append(words, len(bins))))
                counts += np.bincount((of << BITS) | bins, minlength=counts.size).reshape(counts.shape)
        lang_id, bin_id = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang_id": lang_id, "bin": bin_id, "n": counts[lang_id, bin_id]})

    counts = np.full((1 << BITS, len(languages)), 0.1)
    table = drawn.mapInArrow(run, "lang_id long, bin long, n long").groupBy("lang_id", "bin").agg(F.sum("n").alias("n")).toPandas()
    counts[table["bin"], table["lang_id"]] += table["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def shares(likelihood: np.ndarray, words: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of each text's language shares, and the log-likelihood they reach.

    ``likelihood`` has a row for each word, ``words`` the first word of each text.
    """
    count = np.diff(np.append(words, len(likelihood)))
    for _ in range(rounds):
        joint = likelihood * np.repeat(share, count, axis=0)
        total = joint.sum(1, keepdims=True)
        share = np.add.reduceat(joint / total, words, axis=0) / count[:, None]
    return share, np.add.reduceat(np.log(total[:, 0]), words)


def mixtures(model: LanguageModel, data: np.ndarray, starts: np.ndarray, penalty: float, temper: float = 0.5) -> np.ndarray:
    """The language shares of each text, zero for languages outside its set, all zero without letters.

    ``temper`` scales log-likelihoods, since neighbouring trigrams overlap; ``penalty`` is what each
    language costs, in units of the logarithm of the number of words.
    """
    out = np.zeros((len(starts) - 1, len(model.languages)))
    bins, begins, rows = word_trigrams(data, starts)
    if not len(begins) or not model.languages:
        return out
    logs = np.add.reduceat(model.log_likelihood[bins], begins, axis=0) * temper
    likelihood = np.maximum(np.exp(logs - logs.max(1, keepdims=True)), 1e-30)
    texts, words = np.unique(rows, return_index=True)
    count = np.diff(np.append(words, len(rows)))
    share = np.full((len(texts), len(model.languages)), 1 / len(model.languages))
    best, best_score = share, np.full(len(texts), -np.inf)
    for size in range(len(model.languages), 0, -1):
        share, reached = shares(likelihood, words, share, 6 if size == len(model.languages) else 3)
        used = (share > 0).sum(1)
        score = reached - penalty * used * np.log(count + 1)
        better = score > best_score
        best, best_score = np.where(better[:, None], share, best), np.where(better, score, best_score)
        many = np.flatnonzero(used >= size) if size > 1 else []
        smallest = np.where(share > 0, share, np.inf).argmin(1)  # left out next
        share[many, smallest[many]] = 0
        share /= share.sum(1, keepdims=True)
    out[texts] = best
    return out


def identify(docs: DataFrame, text: str, model: LanguageModel, penalty: float = 1.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` (shares by language, over 0) to every row, from its whole text.

    ``lang_pred`` is the language with the largest share and ``score`` that share. A text that is
    null or has no letter, or a model without languages, gives ``und``, 0 and an empty
    mixture. Columns of these names are replaced; the others stay.
    """
    kept = small_batches(docs).select(*[c for c in docs.columns if c not in ("lang_pred", "score", "mixture")])
    mixture = T.MapType(T.StringType(), T.DoubleType())
    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("mixture", mixture)])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            parts = [mixtures(model, data, starts, penalty) for _, data, starts in chunks(batch.column(at))]
            found = np.concatenate(parts) if parts else np.zeros((0, len(model.languages)))
            score = found.max(1, initial=0)
            top = np.where(score > 0, found.argmax(1) if found.shape[1] else 0, len(model.languages))
            for i, t in enumerate(batch.column(at).to_pylist()):
                if not any(map(str.isalpha, t or "")):  # bytes beyond ASCII may be symbols
                    top[i], score[i], found[i] = len(model.languages), 0, 0
            row, lang = np.nonzero(found)
            spans = np.searchsorted(row, np.arange(len(found) + 1)).astype(np.int32)
            maps = pa.MapArray.from_arrays(pa.array(spans), pa.array(names[lang], pa.string()), pa.array(found[row, lang]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[top], pa.string()), pa.array(np.minimum(score, 1.0)), maps], names=schema.names)

    return kept.mapInArrow(run, schema)
