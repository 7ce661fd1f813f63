"""Charts kept current file by file against the same charts made of both whole feeds."""

import datetime as dt
import os

import pytest
from helpers import rows_of
from pyspark.sql import DataFrame

from fixtura.plans import  ratings
from fixtura.plans.inputs import read_feeds


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    return read_feeds(spark, os.path.join(data_root, "sf0.001"))


def test_a_late_rating_concerns_the_days_until_the_next(spark):
    known = spark.sql("SELECT * FROM VALUES ('A', DATE'2001-03-01', 1500), ('A', DATE'2003-02-01', 1600), ('B', DATE'2001-01-01', 1400) AS t(country, date, rating)")
    late = spark.sql("SELECT * FROM VALUES ('A', DATE'2002-12-31', 1550), ('C', DATE'2004-05-01', 1300), ('C', DATE'2009-01-01', 1300) AS t(country, date, rating)")
    spans = ratings.changed_days(known, late, 2005).selectExpr("team", "year", "string(spans[0].date) AS a", "string(spans[0].until) AS b", "size(spans) AS n")
    assert rows_of(spans) == [
        ("A", 2002, "2002-12-31", "2003-01-31", 1), ("A", 2003, "2002-12-31", "2003-01-31", 1),
        ("C", 2004, "2004-05-01", "2008-12-31", 1), ("C", 2005, "2004-05-01", "2008-12-31", 1)]
