"""Word-by-word encoding in every script, equal to the library's; the library itself encodes none of these texts."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq

from roadflow.llm import queries
from roadflow.llm.tokenizer import WordEncoder, tokenizer_file
from tests.llm.test_queries import tables as tables


def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_file())


def test_texts_of_all_scripts_are_split_into_words():
    rng = random.Random(6)
    kinds = ["abcéß", "жгюЯ", "αβγΩ", "天地玄黄", "กขค", "אבג", "عربي", "हिन्दी", "한국어", "0１٣४½Ⅷ", "“”’—…·", "🙂👩‍🔬🇫🇷", " \u00a0\u2003\u3000\n\t\r\x1c\x85", "'s't'll <>|&", "\u0301\u200d\ufeff\x00\x7f"]
    texts = ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(1, 60))) for _ in range(4000)]
    texts += ["<|endoftext|>", "a <|endoftext|> 天<|endoftext|><|endoftext|>  ", "the <|endoftext| > end", "«Ça va»  <|endoftext|>"]
    encoder, same = WordEncoder(tokenizer_file()), library()
    assert all(encoder.words(t) is not None for t in texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)] == [e.ids for e in same.encode_batch(texts, add_special_tokens=False)]


def test_characters_of_later_unicode_versions():
    texts = ["a\U0001e6c0b \u0558", "x \U00033000 y"]
    assert [np.frombuffer(i, "<u4").tolist() for i in WordEncoder(tokenizer_file()).encode_all(texts)] == [library().encode(t, add_special_tokens=False).ids for t in texts]


def test_documents_of_whole_tables(spark, tables):
    same = library()
    docs = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    rows = {r.doc_id: tuple(r)[1:] for r in queries.encode_documents(spark, tables).collect()}
    assert len(rows) == len(docs)
    for d in docs:
        ids = same.encode(d["text"] or "", add_special_tokens=False).ids
        decoded = same.decode(ids, skip_special_tokens=False)
        assert rows[d["doc_id"]] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_a_word_is_merged_once_when_first_looked_up():
    encoder, merged = WordEncoder(tokenizer_file()), []
    merge = encoder.memo.merge
    encoder.memo.merge = lambda word: merged.append(word) or merge(word)
    assert len(set(encoder.encode_all(["one two one", "one two one"]))) == 1
    assert merged == ["one", " two", " one"]
