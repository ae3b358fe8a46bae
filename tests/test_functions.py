"""Column functions: strict dates, name parts, number text, rounding and distances."""

import datetime as dt

from pyspark.sql import functions as F

from nestcensus.functions import (haversine_m, plain_decimal_text, specific_epithet, squash_name, strict_date,
                                  uncertainty_m)
from nestcensus.functions.geo import round_coordinate


def test_strict_date(spark):
    texts = ["2020-02-30", "2020-4-8", " 2020-04-08", "2020-04-08", "NA", "", None, "08/04/2020", "2020-02-29",
             "2021-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(strict_date("x")).collect()]
    assert got == [None, None, None, dt.date(2020, 4, 8), None, None, None, None, dt.date(2020, 2, 29), None]


def test_specific_epithet(spark):
    names = ["Parus major", "Duplus novae-terrae", "Solo", " Lead space", "Two  spaces", None]
    df = spark.createDataFrame([(n,) for n in names], "x string")
    assert [r[0] for r in df.select(specific_epithet(F.col("x"))).collect()] == [
        "major", "novae", None, "space", "spaces", None]


def test_squash_name(spark):
    df = spark.createDataFrame([("  Parus   Major ",)], "x string")
    assert df.select(squash_name(F.col("x"))).first()[0] == "parus major"


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([(4.7,), (-0.12345,), (5.0,), (0.0001,), (None,), (53.123456789,)], "x double")
    assert [r[0] for r in df.select(plain_decimal_text(F.col("x"))).collect()] == [
        "4.7", "-0.12345", "5", "0.0001", None, "53.12346"]


def test_round_coordinate_uses_binary_value(spark):
    df = spark.createDataFrame([(41.186015,), (53.123456789,), (-5.99333,)], "x double")
    assert [r[0] for r in df.select(round_coordinate(F.col("x"))).collect()] == [41.18601, 53.12346, -5.99333]


def test_haversine_one_degree(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 1.0, 0.0), (None, 0.0, 1.0, 0.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 111319.49079327357) < 1e-6 and abs(got[1] - 111319.49079327357) < 1e-6
    assert got[2] is None


def test_uncertainty_rules(spark):
    df = spark.createDataFrame([(685.3, 1370.7, 1113.2, 1113.2), (0.0, 0.0, 0.0, 0.0), (1.0, None, 1.0, 1.0)],
                               "w double, e double, n double, s double")
    got = [r[0] for r in df.select(uncertainty_m(F.col("w"), F.col("e"), F.col("n"), F.col("s"))).collect()]
    assert got == [1400, None, None]
