"""Co-training on made-up documents: the classifiers learn from all of them, not from a sample."""

import random

import pytest

from roadflow.llm import cotraining

GOOD, BAD = "the river runs past the old stone mill".split(), "xq zzk vvw qqx kkz wvx".split()


def documents(n, seed=1):
    """Good and bad texts by turns; only unlabelled ones come from the sources ``rare-good`` and ``rare-bad``."""
    rng = random.Random(seed)
    for i in range(n):
        good = i % 2 == 0
        source = rng.choice(["wiki", "news"] if good else ["spam", "farm"])
        if i % 40 in (20, 21):
            source = "rare-good" if good else "rare-bad"
        yield i, " ".join(rng.choices(GOOD if good else BAD, k=30)), source, good


@pytest.fixture(scope="module")
def tables(spark):
    made = list(documents(2000))
    docs = spark.createDataFrame([(i, text, source, "x") for i, text, source, _ in made], "id long, text string, source string, _text string").repartition(5)
    labels = spark.createDataFrame([(i, int(good)) for i, _, source, good in made if i < 400 and not source.startswith("rare")], "id long, good int")
    return docs, labels


def page_scores(spark, model, text=""):
    rows = spark.createDataFrame([(text, s, "x") for s in ("rare-good", "rare-bad", "never seen")], "text string, source string, _text string")
    return {r.source: r.page_quality for r in cotraining.score(rows, "text", ["source", "_text"], model).collect()}


def test_values_that_no_labelled_document_has_are_learnt(spark, tables):
    docs, labels = tables
    model = cotraining.fit(docs, "text", ["source", "_text"], "id", labels, "good", max_labelled=60)
    found = page_scores(spark, model)
    assert found["rare-good"] > 0.7 > found["never seen"] > 0.3 > found["rare-bad"]


def test_repeated_and_missing_ids(spark, tables):
    docs, labels = tables
    twice = docs.unionByName(docs.where("id < 60").selectExpr("7L as id", "text", "source", "_text"))
    odd = twice.unionByName(docs.limit(50).selectExpr("cast(null as long) as id", "text", "source", "_text"))
    labels = labels.unionByName(spark.createDataFrame([(7, 1), (7, 0), (7, None), (None, 1)], "id long, good int"))
    model = cotraining.fit(odd, "text", ["source", "_text"], "id", labels, "good")
    scored = cotraining.score(odd, "text", ["source", "_text"], model)
    assert scored.count() == 2110 and scored.where("quality between 0 and 1").count() == 2110


def test_no_labels_or_documents(spark, tables):
    docs, labels = tables
    assert cotraining.fit(docs, "text", ["source"], "id", labels.limit(0), "good") is None
    assert cotraining.fit(docs.limit(0), "text", ["source"], "id", labels, "good") is None
    assert cotraining.score(docs, "text", ["source"], None).where("quality is null").count() == 2000
