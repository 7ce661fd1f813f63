import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtura.functions.dates import DATE_FORMATS, usual_day
from fixtura.functions import  missing_to_null, parse_mixed_date, require_date, round2, whole_number


def test_round2_is_half_to_even_like_numpy(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(round2(F.col("a") / F.col("b"))).collect()]
    assert got == [0.12, 0.57, 0.33]


def test_mixed_dates(spark):
    df = spark.createDataFrame([("3/4/2001",), ("13/4/2001",), ("2001-3-4",), ("2001-02-30",), ("junk",), ("1872-11-30",)], "s string")
    got = [r[0] for r in df.select(parse_mixed_date("s")).collect()]
    assert got == [dt.date(2001, 3, 4), dt.date(2001, 4, 13), dt.date(2001, 3, 4), None, None, dt.date(1872, 11, 30)]


def test_usual_dates_read_as_the_formats_do(spark):
    texts = [f"{a}/{b}/{y}" for a in ("0", "2", "02", "12", "13", "30", "31", "002") for b in ("0", "2", "12", "13", "29", "30", "31") for y in ("2001", "2000", "0000", "0001", "99", "12001")]
    texts += ["2001-2-3", "2001-02-03", "2001-02-03\n", " 2001-02-03", "2001-02-03T", "2001-02-3 ", "2001-02", "2001", "0000-01-01", "0001-01-01", "1900-02-29",
              "2/3/2001\n", "2/3/2001 ", "2/3/2001/4", "2//2001", "+2001-02-03", "+12001-02-03", "12001-02-03", "002001-1-1", "2001-013-1", "", None, "1/2", "/", "١/2/2001"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", parse_mixed_date("s").cast("string").alias("got"), F.coalesce(*[F.try_to_date("s", f) for f in DATE_FORMATS]).cast("string").alias("want")).collect()
    assert [(r.s, r.got) for r in rows] == [(r.s, r.want) for r in rows]
    # The usual ones need no format, which would cost an exception for each that does not fit.
    usual = df.where("s IN ('2001-02-03', '2/13/2001', '13/2/2001')").select(usual_day(F.col("s"))).collect()
    assert len(usual) == 3 and all(r[0] is not None for r in usual)


def test_unreadable_date_fails_the_job(spark):
    df = spark.createDataFrame([("2001-02-30",)], "s string")
    with pytest.raises(Exception):
        df.select(require_date("s")).collect()


def test_whole_numbers(spark):
    df = spark.createDataFrame([("2.0",), ("1650.9",), ("-3.7",), (None,)], "s string")
    assert [r[0] for r in df.select(whole_number("s")).collect()] == [2, 1650, -3, None]
    bad = spark.createDataFrame([("x",)], "s string")
    assert bad.select(whole_number("s", strict=False)).first()[0] is None
    with pytest.raises(Exception):
        bad.select(whole_number("s")).collect()


def test_missing_tokens_match_whole_values(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("",), ("#N/A N/A",), ("x",)], "s string")
    assert [r[0] for r in df.select(missing_to_null("s")).collect()] == [None, " NA", "na", None, None, "x"]
