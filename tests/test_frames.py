"""Reshaping helpers checked against plain pandas versions on small rows with nulls and ties."""

import datetime

import pandas as pd
from pyspark.sql import functions as F

from tipoff.functions import frames


def _rows(spark):
    # Group "a" holds most rows and a tie for the best value; group None has a null key.
    data = [("a", 1, 5.0), ("a", 2, 7.0), ("a", 3, 7.0), ("a", 4, None), ("a", 5, 2.0),
            ("b", 6, 1.0), ("b", 7, None), (None, 8, 3.0), (None, 9, 4.0), ("c", 10, None)]
    return data, spark.createDataFrame(data, "g string, id long, v double")


def _brute_top(data, n, descending):
    out = []
    groups = {}
    for row in data:
        groups.setdefault(row[0], []).append(row)
    for rows in groups.values():
        vals = [r for r in rows if r[2] is not None]
        for r in vals:
            better = sum(1 for o in vals if (o[2] > r[2] if descending else o[2] < r[2]))
            if better < n:
                out.append(r)
    return sorted(out, key=lambda r: r[1])


def test_top_per_group_keeps_ties_and_null_keys(spark):
    data, df = _rows(spark)
    for n in (1, 2):
        for descending in (True, False):
            got = sorted((tuple(r) for r in frames.top_per_group(df, ["g"], "v", n, descending).collect()),
                         key=lambda r: r[1])
            assert got == _brute_top(data, n, descending), (n, descending)


def test_replace_first_changes_only_the_first_match(spark):
    texts = ["W01a", "aXbXc", "none", None, "a$b", "ab ab"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(frames.replace_first(F.col("s"), "X|b$", "-")).collect()]
    assert got == ["W01a", "a-bXc", "none", None, "a$-", "ab a-"]
    got = [r[0] for r in df.select(frames.replace_first(F.col("s"), "[a-z]$", "$1")).collect()]
    assert got == ["W01$1", "aXbX$1", "non$1", None, "a$$1", "ab a$1"]


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("2.5", "2021-03-18"), ("x", "18/03/2021"), (None, None), ("-0.5", "2021-02-30")],
                               "num string, day string")
    rows = df.select(frames.safe_cast(F.col("num"), "double").alias("n"),
                     frames.round_half_even(frames.safe_cast(F.col("num"), "double")).alias("r"),
                     frames.parse_date(F.col("day")).alias("d")).collect()
    assert [r["n"] for r in rows] == [2.5, None, None, -0.5]
    assert [r["r"] for r in rows] == [2.0, None, None, -0.0]
    assert [r["d"] for r in rows] == [datetime.date(2021, 3, 18), None, None, None]


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "WTeamID long, WScore long, LTeamID long, other long")
    assert frames.select_matching(df, prefix="w") == ["WTeamID", "WScore"]
    assert frames.select_matching(df, contains="TEAM") == ["WTeamID", "LTeamID"]
    assert frames.select_matching(df, first="WScore", last="LTeamID") == ["WScore", "LTeamID"]
    swapped = frames.rename(df, {"WTeamID": "LTeamID", "LTeamID": "WTeamID"})
    assert swapped.columns == ["LTeamID", "WScore", "WTeamID", "other"] and swapped.first()["WTeamID"] == 3
    assert frames.rename_prefix(df, "W", "A").columns == ["ATeamID", "AScore", "LTeamID", "other"]
    assert frames.relocate(df, ["other"]).columns == ["other", "WTeamID", "WScore", "LTeamID"]
    assert frames.relocate(df, ["WTeamID"], after="LTeamID").columns == ["WScore", "LTeamID", "WTeamID", "other"]
    assert frames.map_columns(df, ["WScore", "other"], lambda c: c * 10).first()[1:] == (20, 3, 40)


def test_split_and_pivot(spark):
    data, df = _rows(spark)
    parts = frames.split_by(df, F.col("v") > 3, ("big", "rest"))
    assert parts["big"].count() + parts["rest"].count() == len(data)
    assert parts["rest"].filter(F.col("v").isNull()).count() == 3
    wide = frames.pivot_mean(df.filter(F.col("g").isNotNull()), ["g"], "id", "v", [1, 2, 99]).orderBy("g")
    pdf = pd.DataFrame(data, columns=["g", "id", "v"]).dropna(subset=["g"])
    want = pdf[pdf["id"].isin([1, 2])].groupby(["g", "id"])["v"].mean().unstack()
    got = wide.toPandas().set_index("g")
    assert got.loc["a", "1"] == want.loc["a", 1] and got.loc["a", "2"] == want.loc["a", 2]
    assert got["99"].isna().all() and pd.isna(got.loc["b", "1"])
    ordered = [r["id"] for r in frames.sort_rows(df, ["v"], ["id"]).collect()]
    assert ordered == [6, 5, 8, 9, 1, 2, 3, 4, 7, 10]
