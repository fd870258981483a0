"""Document fingerprints by winnowing, in DataFrame functions only.

A text is read as pieces: each begins at any character but white space and takes in the small letters that follow. So words are pieces, while
scripts without spaces or cases, and encoded data, are read nearly character by character, wherever a passage starts.
Every run of four pieces is hashed; from every eight neighbouring hashes the smallest is chosen, the rightmost of equal
ones. Two texts that share eleven pieces in a row therefore share a fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = r"\S\p{Ll}{0,19}"
#: Pieces in a hash, and hashes in a window; powers of two, as both are built by doubling.
GRAM, WINDOW = 4, 8
#: Low bits of a chosen value hold its position, counted down so that the rightmost of equal hashes is smallest.
POSITION_BITS = 20
POSITIONS = (1 << POSITION_BITS) - 1
#: Stretches of keys with equally many rows, within which ranges are equally wide.
KNOTS = 256


def _first(array: str, dropped: int) -> Column:
    """All but the last ``dropped`` entries, but the first at least."""
    return F.slice(array, 1, F.greatest(F.size(array) - dropped, F.lit(1)))


def _with_following(array: str, distance: int, combine) -> Column:
    """Each entry combined with the one ``distance`` later, if there is one."""
    return F.transform(array, lambda x, i: combine(x, F.get(array, i + distance)))


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the text's chosen hashes with their positions, packed as ``chosen_hash`` and ``position`` read them.

    In order of position, each once. A null, empty or blank text has none; one with fewer than four
    pieces has one. Equal texts have equal fingerprints.
    """
    step = "_winnowing"
    columns = [c for c in df.columns if c != name]

    def then(df: DataFrame, value: Column) -> DataFrame:
        return df.select(*columns, value.alias(step))

    df = df.select(*columns, F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), 0), lambda piece: F.xxhash64(piece)).alias(step))
    at = 1
    while at < GRAM:
        df = then(df, _with_following(step, at, F.xxhash64))
        at *= 2
    place = lambda x, i: x.bitwiseAND(~POSITIONS).bitwiseOR(POSITIONS - i.bitwiseAND(POSITIONS))
    df = then(df, F.transform(_first(step, GRAM - 1), place))
    at = 1
    while at < WINDOW:
        df = then(df, _with_following(step, at, F.least))
        at *= 2
    return df.select(*columns, F.array_distinct(_first(step, WINDOW - 1)).alias(name))


def chosen_hash(value: Column) -> Column:
    return F.shiftright(value, POSITION_BITS)


def position(value: Column) -> Column:
    """The piece at which a chosen hash starts, modulo 2^20."""
    return POSITIONS - value.bitwiseAND(POSITIONS)


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes of two fingerprints; 1 for two empty ones."""
    a, b = (F.array_distinct(F.transform(c, chosen_hash)) for c in (a, b))
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every > 0, shared / every).otherwise(F.lit(1.0))


def as_string(fingerprint: str) -> Column:
    """Hashes in hexadecimal with their positions: ``hash@position``, space-joined."""
    return F.array_join(F.transform(fingerprint, lambda v: F.concat(F.hex(chosen_hash(v)), F.lit("@"), position(v))), " ")


def with_next(df: DataFrame, key: str, columns: dict[str, str], buckets: int | None = None, prepare=lambda df: df) -> DataFrame:
    """Add columns of the row with the next smaller ``key`` (after the smallest: the greatest), by name.

    Keys are whole numbers; a null key comes last, and rows that share one follow each other in any order. They are dealt into about ``buckets`` ranges, by
    default four for each shuffle partition, sorted on their own; each range borrows the first
    row of the one below. Only ranges' greatest keys reach the driver. ``prepare`` adds columns to the dealt rows.
    """
    spark = df.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    knots = sorted(set(df.approxQuantile(key, [i / KNOTS for i in range(KNOTS + 1)], 0.2 / KNOTS)))
    each = max(1, -(-buckets // KNOTS))
    place = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    bucket = F.lit(0)
    for i, (low, high) in enumerate(zip(knots, knots[1:])):  # within a stretch, ranges are equally wide
        within = F.least(F.floor((place - low) / ((high - low) / each)), F.lit(each - 1))
        bucket = F.when(place >= low, 1 + i * each + within).otherwise(bucket)
    df = df.withColumn("_bucket", bucket.cast("long"))
    heads = sorted(tuple(r) for r in df.groupBy("_bucket").agg(F.max(place)).collect())
    if not heads:
        return df.select(*df.columns[:-1], *[F.lit(None).cast(df.schema[c].dataType).alias(n) for n, c in columns.items()])
    borrowed = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    below = F.broadcast(spark.createDataFrame(borrowed, "_head long, _to long"))
    rows = df.withColumn("_borrowed", F.lit(False)).unionByName(
        df.join(below, place == below["_head"]).withColumn("_bucket", F.col("_to")).drop("_head", "_to").withColumn("_borrowed", F.lit(True))
    )
    order = Window.partitionBy("_bucket").orderBy("_borrowed", F.desc_nulls_last(key))
    rows = prepare(rows.repartition("_bucket")).select("*", *[F.lead(c).over(order).alias(n) for n, c in columns.items()])
    return rows.where(~F.col("_borrowed")).drop("_bucket", "_borrowed")
