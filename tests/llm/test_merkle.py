"""Manifests against trees built row by row from sorted leaves."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadflow.llm.merkle import fold, leaf, proof, prove


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's siblings from the leaf to the root."""
    proofs, spans, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        above, wider = [], []
        for i in range(0, len(level), 2):
            for own, other in ((i, i + 1), (i + 1, i)):
                if i + 1 < len(level):
                    for at in spans[own]:
                        proofs[at].append(level[other])
            above.append(digest(*level[i : i + 2]))
            wider.append(sum(spans[i : i + 2], []))
        level, spans = above, wider
    return level[0], proofs


def expected(rows):
    """(key, group, leaf) -> the subroots, roots and proofs of its copies."""
    groups = {}
    for key, group, text in rows:
        row = [None if v is None else str(v) for v in (key, group, text)]
        groups.setdefault(group, []).append((key, digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in row])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        built[g] = tree([leaf for _, leaf in groups[g]])
    root, above = tree([built[g][0] for g in names])
    out = []
    for g, rest in zip(names, above):
        out += [(key, g, leaf, built[g][0], root, digest(*siblings, *rest)) for (key, leaf), siblings in zip(groups[g], built[g][1])]
    return out


def check(spark, rows):
    df = spark.createDataFrame(rows, "key long, grp string, text string").withColumn("g", F.lit(1)).repartition(3)
    leaves = df.select("key", "grp", "g", leaf("key", "grp", "text").alias("leaf"))
    proved = prove(leaves, "key", "grp", "leaf").withColumn("same", fold(F.col("leaf"), F.col("path")) == F.col("root")).withColumn("proof", F.sha2(proof(F.col("path")), 256)).collect()
    order = lambda r: tuple(str(v) for v in r)
    assert sorted(((r.key, r.grp, r.leaf, r.subroot, r.root, r.proof) for r in proved), key=order) == sorted(expected(rows), key=order)
    assert all(r.same and r.g == 1 for r in proved)


def test_every_row_is_proved(spark):
    rng = random.Random(1)
    rows = [(rng.choice([i, -i, i * 10**15, 7, None]), rng.choice(["en", "en", "de", "é", "", None]), rng.choice(["a", "b\n", None, "", f"t{i}"])) for i in range(300)]
    check(spark, rows + rows[:20])


def test_a_large_group_is_reduced_in_parts(spark):
    check(spark, [(i * 3, "en", f"t{i}") for i in range(9000)] + [(5, "de", "x")])


@pytest.mark.parametrize("rows", [[(1, None, "x")], [(None, None, None)], [(1, "a", "x"), (1, "b", "x")]])
def test_few_rows(spark, rows):
    check(spark, rows)


def test_no_rows(spark):
    assert prove(spark.createDataFrame([], "key long, grp string, leaf string"), "key", "grp", "leaf").count() == 0


def test_a_changed_row_leads_to_another_root(spark):
    rows = spark.createDataFrame([(i, "en", f"t{i}") for i in range(20)], "key long, grp string, text string")
    leaves = rows.select("key", "grp", leaf("key", "text").alias("leaf"), leaf("key", "grp").alias("changed"))
    assert prove(leaves, "key", "grp", "leaf").where(fold(F.col("changed"), F.col("path")) == F.col("root")).count() == 0
