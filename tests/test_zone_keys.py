"""Zone spellings collapse to one comparison key."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from roadflow.functions.zones import zone_key, zone_key_of

VARIANTS = [
    "Vieux-Port",
    " VIEUX - PORT",
    "vieux port",
    "Vieux  -  Port ",
    "vieux--port",
    "VIEUX\tPORT",
    "vieux\u00a0port",
]


@pytest.mark.parametrize("spelling", VARIANTS)
def test_spellings_share_a_key(spelling):
    assert zone_key_of(spelling) == "vieux port"


def test_unicode_forms_agree():
    composed = "Saint-Éloi"
    decomposed = unicodedata.normalize("NFD", composed)
    assert composed != decomposed
    assert zone_key_of(composed) == zone_key_of(decomposed) == "saint éloi"


def test_empty_and_null():
    assert zone_key_of("") == ""
    assert zone_key_of("    ") == ""
    assert zone_key_of(None) is None


def test_column_helper_matches(spark):
    rows = [(v,) for v in VARIANTS] + [("Saint-Éloi",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "z string").select(zone_key(F.col("z"))).collect()]
    assert got == [zone_key_of(r[0]) for r in rows]
