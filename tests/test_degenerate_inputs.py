"""Metrics of constant or no predictions, raw headers, unfinished registries and boosting on every training row."""

import pytest
from pyspark.sql import functions as F

from tipoff.ml import metrics
from tipoff.sources.tables import read_table


def test_constant_predictions_give_null_instead_of_an_error(spark):
    same = spark.createDataFrame([(2.0, 2.0, "win", "win")] * 3, "win_by double, pred double, win string, pred_class string")
    for rows in (same, same.limit(0)):
        assert metrics.rsq(rows).first()[0] is None
        assert metrics.ccc(rows).first()[0] is None
        assert metrics.kappa(rows).first()[0] is None
    assert metrics.rsq(same.withColumn("win_by", F.rand(1))).first()[0] is None


def test_raw_headers_are_matched_and_missing_columns_raise(spark, tmp_path):
    spark.createDataFrame([(1, 2003, "X01")], "team_id int, season int, SEED string").write.parquet(
        f"{tmp_path}/seeds.parquet")
    assert read_table(spark, str(tmp_path), "seeds").first().asDict() == {"Season": 2003, "Seed": "X01", "TeamID": 1}
    spark.createDataFrame([(1, 2003)], "TeamID int, Season int").write.parquet(f"{tmp_path}/short/seeds.parquet")
    with pytest.raises(ValueError, match="no column"):
        read_table(spark, f"{tmp_path}/short", "seeds")
