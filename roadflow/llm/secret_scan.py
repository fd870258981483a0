"""Finding credentials in texts, and telling live ones from widely copied examples.

Candidates are found by pattern. How many owners hold the same value then
separates examples, which documentation spreads over many owners, from
credentials of one owner, however many repositories hold copies of these. Random-looking values that no pattern names
count as secrets only if this ownership is narrow.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans that start together are listed: pattern, group that holds the value, its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
KINDS = [*PATTERNS, "random"]
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
KEYWORD = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()).add("value", T.StringType()))


def looks_random(value: str, bits: float = 3.5) -> bool:
    """Both letter cases and digits, at ``bits`` of entropy a character or more."""
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and re.search("[0-9]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= bits


def find_candidates(text: str | None) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of each candidate, by start, then kind. Positions count code points."""
    text, found = text or "", []
    if KEYWORD.search(text):
        pattern, group, least = PATTERNS["assign"]
        found += [("assign", *m.span(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    if "AKIA" in text:
        pattern, group, least = PATTERNS["access"]
        found += [("access", *m.span(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    # A hex match is a maximal run, so the runs long enough are the matches kept.
    found += [("hex", *m.span(), m[0]) for m in HEX_RUN.finditer(text)]
    base = [(s, e) for _, s, e, _ in found]
    for m in RANDOM.finditer(text):
        if looks_random(m[0]) and not any(s < m.end() and m.start() < e for s, e in base):
            found.append(("random", *m.span(), m[0]))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


@F.pandas_udf(SPANS)
def candidates(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for series in texts:
        yield pd.Series([find_candidates(t) for t in series], dtype=object)


def mark_of(text: str | Column) -> Column:
    """Tells texts under one key apart; alike texts have alike secrets."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def secrets_of(docs: DataFrame, text: str, key: str, owner: str | Column, repository: str | Column, max_owners: int) -> DataFrame:
    """The listed secrets of each key and text that has any: ``key``, ``mark``, ``secrets``."""
    named = lambda c: F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
    found = docs.select(F.col(key).alias("key"), mark_of(text).alias("mark"), named(owner).alias("owner"), named(repository).alias("repository"), candidates(text).alias("found"))
    spans = found.where(F.size("found") > 0).select("key", "mark", "owner", "repository", F.explode("found").alias("s"))
    spans = spans.select("key", "mark", "owner", "repository", "s.kind", "s.start", "s.end", F.sha2("s.value", 256).alias("hash"))
    spans = spans.checkpoint()  # both the counts and the spans need it; texts are scanned once
    # Pairs are made distinct before they are counted, so a value in very many documents is summed up early.
    count = lambda c, name: spans.select("hash", c).distinct().groupBy("hash").agg(F.count("*").alias(name))
    own = spans.select("key", "mark", "kind", "start", "end", "hash").distinct()  # once for rows that repeat key and text
    known = own.join(count("owner", "owners").join(count("repository", "repositories"), "hash"), "hash")
    known = known.withColumn("live", F.col("owners") <= max_owners)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    listed = F.sort_array(F.collect_list(F.struct("start", order, "end", "kind", "hash", "owners", "repositories", "live")))
    return known.where(F.col("live") | (F.col("kind") != "random")).groupBy("key", "mark").agg(listed.alias("secrets"))


def scan(docs: DataFrame, text: str, key: str, owner: str | Column, repository: str | Column, max_owners: int = 3) -> DataFrame:
    """The secrets of every text: one row for each row of ``docs`` with its key and ``secrets``.

    ``secrets`` lists kind, start, end, the value's SHA-256, how many owners and repositories hold the
    value, and ``live``: no more than ``max_owners`` do. Pattern matches are
    all listed, random-looking values only if live. Null owners or repositories count as
    one unnamed each. A null or empty text has an empty list. Rows may repeat a key or have none: each lists the secrets of its own text.
    """
    listed = secrets_of(docs, text, key, owner, repository, max_owners)
    none = F.array().cast(listed.schema["secrets"].dataType)
    rows = docs.select(F.col(key).alias("own_key"), mark_of(text).alias("own_mark"))
    found = rows.join(listed, F.col("own_key").eqNullSafe(F.col("key")) & (F.col("own_mark") == F.col("mark")), "left")
    return found.select(F.col("own_key").alias(key), F.coalesce("secrets", none).alias("secrets"))


def redact(docs: DataFrame, text: str, key: str, owner: str | Column, repository: str | Column, mark: str = "[secret]", max_owners: int = 3) -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by ``mark``; copied examples stay.

    Rows without live secrets, null texts among them, stay as they are. Rows may repeat a key or have none, and other columns may have any name.
    """
    found = secrets_of(docs, text, key, owner, repository, max_owners)
    found = found.select("key", "mark", F.filter("secrets", lambda s: s["live"]).alias("secrets")).where(F.size("secrets") > 0)
    own = F.col("row")[text]
    # What lies between secrets is kept; a secret that starts within the one before adds only its rest.
    step = lambda done, s: F.struct(
        F.when(s["start"] >= done["at"], F.concat(done["text"], own.substr(done["at"] + 1, s["start"] - done["at"]), F.lit(mark))).otherwise(done["text"]).alias("text"),
        F.greatest(done["at"], s["end"]).alias("at"),
    )
    clean = F.aggregate("secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step, lambda done: F.concat(done["text"], own.substr(done["at"] + 1, F.length(own))))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(found, F.col("row")[key].eqNullSafe(F.col("key")) & (mark_of(own) == F.col("mark")), "left")
    return joined.select(*[(F.when(F.col("secrets").isNull(), own).otherwise(clean) if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
