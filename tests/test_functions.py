"""Scalar rules: label cleaning, pseudonyms, time differences."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardmart.functions import (clean_label, minutes_between, pseudonym, strip_identifier,
                                unknown_pseudonym)


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("raw,clean", [
    ("tea:green x^y 7UP,", "Tea:Green X^Y 7up"),
    ("café-au-lait", "Cafaulait"),
    ("!!!", ""),
    (None, "Unknown"),
    ("  two  spaces ", "  Two  Spaces "),
    ("a::b^^c", "A::B^^C"),
])
def test_clean_label(spark, raw, clean):
    assert _one(spark, clean_label, raw) == clean


def test_card_spellings_share_a_pseudonym(spark):
    df = spark.createDataFrame([("0000 0001",), ("0000-0001",), ("**00000001**",)], "c string")
    values = {r.p for r in df.select(pseudonym(strip_identifier("c")).alias("p")).collect()}
    assert len(values) == 1


def test_unknown_pseudonym_is_stable(spark):
    value = spark.range(1).select(unknown_pseudonym().alias("p")).first().p
    assert value == 825932089691697463


def test_minutes_count_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 10, 3, 10, 0, 50),
                                 dt.datetime(2022, 10, 3, 10, 1, 10))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_between("a", "b").alias("m")).first().m == 1


def test_minutes_ignore_session_time_zone(spark):
    # 02:30 does not exist in New York on 2022-03-13; wall-clock minutes still count 31.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2022, 3, 13, 1, 59, 0),
                                     dt.datetime(2022, 3, 13, 2, 30, 0))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(minutes_between("a", "b").alias("m")).first().m == 31
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
