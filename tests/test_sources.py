"""CSV releases survive loading to the last digit, and incomplete files are refused. All values are made up."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.operators import rankings
from tipoff.schemas import MATCHUP_IDS, SEEDS
from tipoff.sources.csv_release import column_profile, load_csv_release, read_csv_table
from tipoff.sources.ingest import ingest_rankings
from tipoff.sources.sinks import csv_sink
from tipoff.sources.tables import csv_scan, csv_scan_inferred

KINDS = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("s", T.StringType())])


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_values_arrive_unchanged_in_any_column_order_and_number_of_files(spark, tmp_path):
    write(tmp_path / "t.csv/a.csv", 's,id,other,x\n"a, ""b"" \\ c\nd\r\ne",1,?,0.1\n\t NA ,2,?,NaN\n"  Two  words\t",3,?,1e-300\n')
    write(tmp_path / "t.csv/b.csv", 's,id,other,x\n"",9007199254740993,?,NA\nna,NA,,-0.30000000000000004\n\\,5,,123456789.12345679\n')
    rows = {r.id: (r.x, r.s) for r in read_csv_table(spark, str(tmp_path / "t.csv"), KINDS).collect()}
    assert rows == {1: (0.1, 'a, "b" \\ c\nd\r\ne'), 2: (None, None), 3: (1e-300, "Two  words"),
                    9007199254740993: (None, None), None: (-0.30000000000000004, "na"), 5: (123456789.12345679, "\\")}


def test_files_lacking_a_column_are_refused(spark, tmp_path):
    write(tmp_path / "one.csv", "id,x\n1,2\n")
    with pytest.raises(ValueError, match="no column s"):
        read_csv_table(spark, str(tmp_path / "one.csv"), KINDS)
    write(tmp_path / "two.csv/a.csv", "id,x,s\n1,2,a\n")
    write(tmp_path / "two.csv/b.csv", "id,s\n1,a\n")
    with pytest.raises(Exception):
        read_csv_table(spark, str(tmp_path / "two.csv"), KINDS).collect()


def test_profile_counts_nulls_and_distinct_values(spark):
    rows = [(1, 0.0, "a"), (1, -0.0, "A"), (None, None, None), (2, math.pi, "a"), (2, math.pi, "a ")]
    got = {r.column_name: tuple(r)[2:] for r in column_profile(spark.createDataFrame(rows, KINDS), "t").collect()}
    assert got == {"id": ("long", 5, 1, 2), "x": ("double", 5, 1, 2), "s": ("string", 5, 1, 3)}
    empty = column_profile(spark.createDataFrame([], KINDS), "t").collect()
    assert [tuple(r)[3:] for r in empty] == [(0, 0, 0)] * 3


def test_a_release_becomes_an_input_folder(spark, tmp_path):
    write(tmp_path / "in/seeds.csv", "Season,Seed,TeamID\n2019,W01,7\n2019,X16a,8\n")
    write(tmp_path / "in/matchup_ids.csv", "ID,Pred\n2019_7_8,0.5\n")
    out = str(tmp_path / "out")
    report = load_csv_release(spark, str(tmp_path / "in"), out, ["seeds", "matchup_ids"])
    assert {(r.table_name, r.column_name, r.n_rows) for r in report.collect()} == {
        *(("seeds", c, 2) for c in SEEDS.names), *(("matchup_ids", c, 1) for c in MATCHUP_IDS.names)}
    from tipoff.plans import jobs

    assert sorted(map(tuple, jobs.parse_seeds(spark, out).collect())) == [(2019, 7, 1), (2019, 8, 16)]


def test_plain_csv_scans_read_what_the_sink_wrote(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0.25, "a,b"), (2, None, None)], KINDS)
    csv_sink(rows, str(tmp_path / "t"))
    assert sorted(csv_scan(spark, str(tmp_path / "t"), KINDS).collect()) == sorted(rows.collect())
    assert dict(csv_scan_inferred(spark, str(tmp_path / "t")).dtypes) == {"id": "int", "x": "double", "s": "string"}
    assert csv_scan_inferred(spark, str(tmp_path / "t")).agg(F.sum("id")).first()[0] == 3


def test_tasks_that_write_rankings_hold_a_fixed_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rankings, "ROWS_PER_TASK", 500)
    ranks = spark.range(10_000).selectExpr("2019 + id % 2 AS Season", "id % 10 AS RankingDayNum", "' pom' AS SystemName",
                                           "id div 10 AS TeamID", "id % 300 AS OrdinalRank")
    written = ingest_rankings(spark, ranks, str(tmp_path / "rankings"))
    assert written.count() == 10_000 and {r.SystemName for r in written.select("SystemName").distinct().collect()} == {"POM"}
    assert max(r["count"] for r in written.groupBy(F.input_file_name()).count().collect()) < 1_000
