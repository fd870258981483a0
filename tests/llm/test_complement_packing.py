"""Whole documents in few sequences: every id is kept once, and hardly a token is padding."""

import random
from collections import Counter

import numpy as np
import pytest

from roadflow.llm.complement_packing import Complements, pack_whole, plan
from roadflow.llm.tokenizer import tokenizer_file


def test_plans_hold_every_piece_once():
    rng = random.Random(2)
    for size in (1, 7, 30, 200):
        for _ in range(60):
            counts = Counter({rng.randint(1, size): rng.choice([1, 2, 5, 10**9]) for _ in range(rng.randint(0, 20))})
            patterns, held = plan(counts, size), Counter()
            for times, lengths in patterns:
                assert times > 0 and sum(n * each for n, each in lengths.items()) <= size
                for n, each in lengths.items():
                    held[n] += times * each
            assert held == counts


def test_exact_fills_leave_no_padding():
    patterns = plan({700: 3, 324: 1, 200: 1, 124: 1, 100: 1, 150: 1, 74: 1}, 1024, held_back=0)
    assert sum(times for times, _ in patterns) == 3  # beside one, a pair and three pieces


def test_fills_are_found_whenever_they_exist():
    rng = random.Random(3)
    for _ in range(400):
        left = [0, *(rng.choice([0, 0, 0, 1, 2]) for _ in range(14))]
        index = Complements(left)
        items = [n for n, count in enumerate(left) for _ in range(count)]
        for first in {*items}:
            rest, gap = list(items), 14 - first
            rest.remove(first)
            sums = {a for a in rest} | {a + b for i, a in enumerate(rest) for b in rest[:i]}
            sums |= {a + b + c for i, a in enumerate(rest) for j, b in enumerate(rest[:i]) for c in rest[:j]}
            found = index.fill(first, gap)
            assert (found is not None) == (gap == 0 or gap in sums)
            assert found is None or (sum(found) == 14 and not Counter(found) - Counter(items))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["river", "stone", "über", "naïve", "12", "don't", "x.", "\n", "道路"]
    return [" ".join(rng.choices(words, k=rng.choice([1, 5, 30, 90, 700]))) for _ in range(150)] + [None, "", "same", "same", "long " * 2000]


def test_packing_keeps_documents_whole(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_file())
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "id long, text string, part int").repartition(3)  # ids occur twice
    pieces = pack_whole(docs, "text", "id", tokenizer_file(), size=256, end_id=2).collect()
    assert pieces[0].asDict().keys() == {"id", "piece", "start", "tokens", "sequence_id", "offset"}
    by_id, by_sequence = {}, {}
    for r in pieces:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        by_id.setdefault(r.id, []).append((r.piece, r.start, tuple(ids)))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    for i in range((len(texts) + 1) // 2):
        wanted = []
        for text in texts[2 * i : 2 * i + 2]:
            ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
            first = (len(ids) - 1) % 256 + 1
            starts = [0, *range(first, len(ids), 256)]
            wanted += [(n, a, tuple(ids[a:b])) for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
        assert sorted(by_id[i]) == sorted(wanted)
    tokens = 0
    for held in by_sequence.values():
        held.sort()
        assert [at for at, _ in held] == np.cumsum([0, *[n for _, n in held[:-1]]]).tolist()
        assert sum(n for _, n in held) <= 256
        tokens += sum(n for _, n in held)
    assert len(by_sequence) <= tokens / 256 * 1.05 + 1


def test_no_documents(spark):
    assert pack_whole(spark.createDataFrame([], "id long, text string"), "text", "id", tokenizer_file()).count() == 0
