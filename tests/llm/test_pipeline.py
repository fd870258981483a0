"""Stages of the corpus pipeline on rows with missing and repeated ids."""

import random

import numpy as np

import corpus_pipeline
from roadflow.llm.tokenizer import tokenizer_file


def test_near_duplicates_keep_rows_without_or_with_shared_ids(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(20))
    rows = [(1, text("a")), (2, text("b")), (2, text("b")), (2, text("b")), (3, text("c")), (3, text("d")), (None, text("e")), (None, text("e")), (None, text("f")), (4, text("a"))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == [text(w) for w in "abcdef"]
    assert len({r.doc_id for r in kept} - {None}) == 6 and {1, 2, 3} <= {r.doc_id for r in kept}


def tokens_as_texts(pieces):
    from tokenizers import Tokenizer

    library, ids = Tokenizer.from_str(tokenizer_file()), {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u4").tolist())
    return {i: library.decode(tokens[:-1]) for i, tokens in ids.items()}


def test_documents_pass_all_stages(spark, tmp_path):
    """All texts, and the credential in one of them, are made up for the test."""
    rng = random.Random(4)
    words = {"en": "the river and a stone of old was here with".split(), "fr": "le fleuve et une pierre de la vieille est ici avec".split()}
    text = lambda lang, n=80: " ".join(rng.choice(words[lang]) + rng.choice(["", "", "s", "x"]) + str(rng.randint(0, 99)) * rng.randint(0, 1) for _ in range(n))
    passage, key = text("en", 70), "Zx9Qw3Er5Ty7Ui1Op2As"
    rows = {i: text("en" if i % 2 else "fr") for i in range(20)}
    rows |= {20: rows[1], 21: rows[1].replace(" ", "  "), 22: None, 23: "12 — 34 !", 24: "", 25: f"{text('fr')} password = {key}"}
    rows |= {26: f"{text('en')} {passage} {text('en')}", 27: f"{text('en')} {passage} {text('en')}", 28: text("en") + " tail"}
    table = [(i, t, "en" if i % 2 else "fr", "site", len(t or ""), "more") for i, t in rows.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _key string"
    spark.createDataFrame(table, schema).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = tokens_as_texts(corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert found.keys() == {*range(20), 25, 26, 27, 28}
    assert all(found[i] == rows[i] for i in [*range(20), 28]) and found[25] == rows[25].replace(f"password = {key}", "[secret]")
    assert not any(key in t or passage[:200] in t for t in found.values())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
