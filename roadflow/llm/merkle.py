"""A Merkle manifest: one digest for a whole dataset, and for every row the proof that it is under that digest.

A group's leaves stand in the order of their keys. They are placed by rank queries instead of a sort: the keys of a
group form a bitmap, kept as its non-zero 64-bit words, and a directory of popcounts says how many keys lie before each
word. Slots that lie together then go to one task, which reduces many levels of the tree at once.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.ordering import number_rows

#: Levels of the tree that one task reduces: it holds at most 2^LEVELS nodes.
LEVELS = 12
#: A directory entry counts the keys of this many bits of children, so no window over it holds more than 2^DIGIT rows.
DIGIT = 15
PATH = T.ArrayType(T.StructType().add("left", T.StringType()).add("right", T.StringType()))


def leaf(*columns: str) -> Column:
    """The SHA-256 (hex) of a row's values: each as its number of UTF-8 bytes, a colon and the text, or ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof(path: Column) -> Column:
    """All sibling digests of a path, joined from the leaf to the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def rank(rows: DataFrame, groups: list[str], key: str) -> DataFrame:
    """Add ``before``, the rows of the same group with a smaller ``key`` (long, not null), and ``ties``, those with an equal one."""
    word, bit = F.shiftright(key, 6), F.col(key).bitwiseAND(63).cast("int")
    keys = rows.groupBy(*groups, key).count().withColumns({"_word": word, "_bit": bit})
    more = F.collect_list(F.when(F.col("count") > 1, F.struct("_bit", (F.col("count") - 1).alias("more"))))  # at most 64 of a word
    words = keys.groupBy(*groups, "_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"), more.alias("_more"), F.sum("count").alias("_n")).checkpoint()

    directory, start, level = words, F.lit(0), words.select(*groups, "_word", "_n")
    for shift in range(0, 58, DIGIT):
        entry = f"_entry{shift}"
        level = level.groupBy(*groups, F.shiftright("_word", DIGIT if shift else 0).alias("_word")).agg(F.sum("_n").alias("_n"))
        parent = [F.shiftright("_word", DIGIT)] if shift + DIGIT < 58 else []
        earlier = Window.partitionBy(*groups, *parent).orderBy("_word").rowsBetween(Window.unboundedPreceding, -1)
        starts = level.select(*groups, F.col("_word").alias(entry), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(f"_start{shift}"))
        directory = directory.withColumn(entry, F.shiftright("_word", shift)).join(starts, [*groups, entry]).drop(entry)
        start = start + F.col(f"_start{shift}")
    directory = directory.select(*groups, "_word", "_bits", "_more", start.alias("_start"))

    found = rows.withColumns({"_word": word, "_bit": bit}).join(directory, [*groups, "_word"])
    lower = F.bit_count(F.col("_bits").bitwiseAND(F.expr("~shiftleft(-1L, _bit)")))
    repeats = F.aggregate(F.filter("_more", lambda m: m["_bit"] < F.col("_bit")), F.lit(0).cast("long"), lambda n, m: n + m["more"])
    own = F.aggregate(F.filter("_more", lambda m: m["_bit"] == F.col("_bit")), F.lit(1).cast("long"), lambda n, m: n + m["more"])
    return found.select(*rows.columns, (F.col("_start") + lower + repeats).alias("before"), own.alias("ties"))


def place(rows: DataFrame, group: str, keys: list[str]) -> DataFrame:
    """Add ``place``, each row's own number (from 0) in its group's order of ``keys`` (longs); a key is looked at only for rows that tie in those before."""
    columns, groups = rows.columns, [group]
    ranked = rank(rows, groups, keys[0]).checkpoint()
    done = ranked.where("ties = 1").select(*columns, F.col("before").alias("place"))
    for last, key in zip(keys, keys[1:]):
        groups = [*groups, last]
        tied = ranked.where("ties > 1").select(*columns, F.col("before").alias("_base"))
        if tied.isEmpty():
            break
        ranked = rank(tied, groups, key).withColumn("before", F.col("_base") + F.col("before")).checkpoint()
        done = done.unionByName(ranked.where("ties = 1").select(*columns, F.col("before").alias("place")))
    return done


def reduce_levels(slots: list[str], size: int) -> list[list[str]]:
    """The levels above aligned slots, lowest first, up to LEVELS of them or the root of a tree of ``size`` nodes."""
    levels = [slots]
    while size > 1 and len(levels) <= LEVELS:
        below, size = levels[-1], (size + 1) // 2
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _slots(nodes: pa.Table) -> tuple[list[int], list[str]]:
    """Each row's slot, and the digests by slot."""
    at = [p & ((1 << LEVELS) - 1) for p in nodes["place"].to_pylist()]
    slots = [""] * len(at)
    for i, digest in zip(at, nodes["digest"].to_pylist()):
        slots[i] = digest
    return at, slots


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (g, place, size, digest) and those that tasks reduce them to, until each group has one."""

    def top(nodes: pa.Table) -> pa.Table:
        size = nodes["size"][0].as_py()
        digest = reduce_levels(_slots(nodes)[1], size)[-1][0]
        return pa.table({"g": nodes["g"][:1], "place": [nodes["place"][0].as_py() >> LEVELS], "size": [-(-size >> LEVELS)], "digest": [digest]})

    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        below = levels[-1].select("g", "place", "size", "digest")
        levels.append(below.groupBy("g", F.shiftright("place", LEVELS)).applyInArrow(top, "g string, place long, size long, digest string").checkpoint())
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes with their path to the root; ``tops`` holds what is above each group: place, root, subroot, path."""

    def spread(nodes: pa.Table, above: pa.Table) -> pa.Table:
        at, slots = _slots(nodes)
        levels = reduce_levels(slots, nodes["size"][0].as_py())[:-1]
        left, right, rest = [], [], above["path"][0].as_py()
        for i in at:
            for level in levels:
                left.append(level[i - 1] if i & 1 else "")
                right.append(level[i + 1] if not i & 1 and i + 1 < len(level) else "")
                i >>= 1
            left += [s["left"] for s in rest]
            right += [s["right"] for s in rest]
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        each = len(levels) + len(rest)
        path = pa.ListArray.from_arrays(pa.array(range(0, each * len(at) + 1, each) if each else [0] * (len(at) + 1), pa.int32()), steps)
        same = {c: pa.array([above[c][0].as_py()] * len(at), pa.string()) for c in ("root", "subroot")}
        return pa.table({"g": nodes["g"], "place": nodes["place"], "row": nodes["row"], **same, "path": path})

    for level in reversed(levels[:-1]):
        if "row" not in level.columns:
            level = level.withColumn("row", F.lit(None).cast("string"))
        out = T.StructType([level.schema["g"], level.schema["place"], level.schema["row"]]).add("root", "string").add("subroot", "string").add("path", PATH)
        above = tops.groupBy("g", "place")
        tops = level.groupBy("g", F.shiftright("place", LEVELS)).cogroup(above).applyInArrow(spread, out)
    return tops


def prove(rows: DataFrame, key: str, group: str, digest: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` (siblings to the left or right, level by level) to every row.

    The rows of each ``group`` stand in the order of ``key`` (long), and two neighbours make a node, until one is left; so do these
    groups' subroots, ordered by group (null first). A null key comes first. Rows that share a key are ordered by digest, and equal
    rows stand side by side, each as a leaf of its own. All columns are carried along, so pass narrow rows; one that is
    named like an added column gives way to it. An empty table gives no rows.
    """
    g = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    ids = {"id": F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))), "mark": F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), "copy": F.monotonically_increasing_id()}
    leaves = rows.select(F.struct(*rows.columns).alias("row"), g.alias("g"), F.col(digest).alias("digest"), *[c.alias(n) for n, c in ids.items()]).checkpoint()
    placed = place(leaves, "g", ["id", "mark", "copy"])
    sizes = leaves.groupBy("g").agg(F.count("*").alias("size"))
    levels = _climb(placed.join(sizes, "g").select("g", "place", "size", "digest", "row").checkpoint())

    subroots = number_rows(levels[-1].select("g", "digest"), ["g"], "place", 0)
    groups = subroots.select(F.lit("").alias("g"), "place", F.lit(subroots.count()).cast("long").alias("size"), "digest", F.struct("g", "digest").alias("row"))
    above = _climb(groups)
    nothing = F.array().cast(PATH)
    root = above[-1].select("g", "place", F.col("digest").alias("root"), F.lit("").alias("subroot"), nothing.alias("path"))
    tops = _descend(above, root).select(F.col("row.g").alias("g"), F.lit(0).cast("long").alias("place"), "root", F.col("row.digest").alias("subroot"), "path").checkpoint()
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return _descend(levels, tops).select(*kept, "subroot", "root", "path")
