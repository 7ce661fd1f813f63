"""The as-of lookup against a brute-force version on generated rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fixtura.operators.asof import asof_attach, yearly_lists


def _brute(left, obs, inclusive):
    out = []
    for i, (team, day) in enumerate(left):
        best = None
        for k, d, v in obs:
            if k is None or d is None or k != team or day is None:
                continue
            if (d <= day) if inclusive else (d < day):
                if best is None or (d, v) > best:
                    best = (d, v)
        out.append((i, team, day, None if best is None else best[1]))
    return sorted(out, key=lambda r: r[0])


def _generate(seed, n_left=400, n_obs=300):
    rnd = random.Random(seed)
    teams = ["hot"] * 6 + ["a", "b", "c", "d", None]
    base = dt.date(1990, 1, 1)
    left = [(rnd.choice(teams), base + dt.timedelta(days=rnd.randint(0, 60))) for _ in range(n_left)]
    left += [("a", None), ("zzz", base)]
    obs = [(rnd.choice(teams), base + dt.timedelta(days=rnd.randint(0, 60)), rnd.randint(-5, 50)) for _ in range(n_obs)]
    obs += [("a", None, 99), ("hot", base, 7), ("hot", base, 7)]
    return left, obs


def _run(spark, left, obs, inclusive, partitions=3):
    ldf = spark.createDataFrame([(i, t, d) for i, (t, d) in enumerate(left)], "i int, team string, day date")
    odf = spark.createDataFrame(obs, "country string, date date, rating int")
    ldf = ldf.repartition(partitions)
    odf = odf.repartition(partitions + 1)
    got = asof_attach(
        ldf, odf, {"team": "rating"}, left_time="day", obs_key="country", obs_time="date", value="rating",
        inclusive=inclusive,
    )
    return sorted(((r.i, r.team, r.day, r.rating) for r in got.collect()), key=lambda r: r[0])


def test_matches_brute_force_inclusive(spark):
    left, obs = _generate(1)
    assert _run(spark, left, obs, True) == _brute(left, obs, True)


def test_matches_brute_force_strict(spark):
    left, obs = _generate(2)
    assert _run(spark, left, obs, False) == _brute(left, obs, False)


def test_full_years_year_ends_and_days_to_come(spark):
    rnd = random.Random(4)
    first, next_year = dt.date(2019, 12, 1), dt.date(dt.date.today().year + 1, 1, 1)
    days = [first + dt.timedelta(days=d) for d in range(800)] + [next_year + dt.timedelta(days=150 * d) for d in range(-3, 8)]
    obs = [("full", d, rnd.randint(1, 2000)) for d in days[20:]] + [("few", d, i) for i, d in enumerate(days[31::97])]
    obs += [("ends", dt.date(2020, 12, 31), 1), ("ends", dt.date(2021, 1, 1), 2)]
    left = [(team, d) for team in ("full", "few", "ends") for d in days]
    for inclusive in (True, False):
        assert _run(spark, left, obs, inclusive) == _brute(left, obs, inclusive)


def test_a_lookup_does_not_search_the_days_of_a_year(spark):
    left = spark.createDataFrame([("a", dt.date(2020, 5, 1))], "team string, day date")
    obs = spark.createDataFrame([("a", dt.date(2020, 1, 1), 1)], "country string, date date, rating int")
    lists = yearly_lists(obs, "country", "date", "rating")
    assert lists.where(F.col("year") <= dt.date.today().year).where("days IS NOT NULL").count() == 0
    assert asof_attach(left, obs, {"team": "rating"}, "day", "country", "date", "rating").first()["rating"] == 1


def test_partitioning_does_not_change_result(spark):
    left, obs = _generate(3)
    assert _run(spark, left, obs, True, partitions=1) == _run(spark, left, obs, True, partitions=7)


def test_two_roles_keep_row_count(spark):
    rows = [(i, "hot", "a" if i % 2 else "hot", dt.date(1990, 1, 1 + i % 20)) for i in range(200)]
    left = spark.createDataFrame(rows, "i int, home string, away string, day date")
    obs = spark.createDataFrame([("hot", dt.date(1990, 1, 5), 10), ("a", dt.date(1990, 1, 2), 3)], "country string, date date, rating int")
    got = asof_attach(left, obs, {"home": "hr", "away": "ar"}, "day", "country", "date", "rating")
    assert got.count() == 200
    assert got.where((F.col("day") < F.lit("1990-01-05").cast("date")) & F.col("hr").isNotNull()).count() == 0


def test_hot_team_is_collapsed_to_its_days(spark):
    # One made-up team plays a third of all matches, on a handful of distinct days.
    base = dt.date(2000, 1, 1)
    rows = [(i, "hot" if i % 3 == 0 else f"t{i % 50}", "x", base + dt.timedelta(days=i % 30)) for i in range(30000)]
    left = spark.createDataFrame(rows, "i int, home string, away string, day date").repartition(8)
    obs = spark.createDataFrame(
        [("hot", base + dt.timedelta(days=d), 1000 + d) for d in range(0, 30, 7)], "country string, date date, rating int"
    )
    got = asof_attach(left, obs, {"home": "hr", "away": "ar"}, "day", "country", "date", "rating")
    assert got.count() == 30000
    hot = got.where(F.col("home") == "hot").groupBy("day").agg(F.countDistinct("hr").alias("n"))
    assert hot.where(F.col("n") != 1).count() == 0
    probes = left.select(F.explode(F.array("home", "away")).alias("country"), F.col("day").alias("date")).distinct()
    hot_days = {d for (_, home, _, d) in rows if home == "hot"}
    assert probes.where(F.col("country") == "hot").count() == len(hot_days)


def test_left_rows_are_not_sorted(spark):
    # Without broadcasts, as with many keys.
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        left, obs = _generate(5)
        ldf = spark.createDataFrame(left, "team string, day date")
        got = asof_attach(ldf, spark.createDataFrame(obs, "country string, date date, rating int"), {"team": "rating"}, "day", "country", "date", "rating")
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert got.count() == len(left)
    finally:
        spark.conf.set(name, before)
