"""Groups too small for a correlation, and race levels without a population target."""

import os

from surveyspark.plans.responses import race_level_shares
from surveyspark.streaming.correlation import finish


def test_running_correlation_is_null_for_one_row_or_a_constant_column(spark):
    state = spark.createDataFrame([("a", 1, 0.0, 0.0, 0.0), ("b", 5, 0.0, 0.0, 2.0), ("c", 3, 1.0, 1.0, 4.0)],
                                  "race string, n long, sxy double, sxx double, syy double")
    rows = {r.race: (r.r, r.se) for r in finish(state).collect()}
    assert rows["a"] == (None, None) and rows["b"] == (None, None)
    assert rows["c"][0] == 0.5


def test_race_without_a_target_keeps_its_share(spark, sf0001, tmp_path):
    os.symlink(f"{sf0001}/survey_responses.parquet", tmp_path / "survey_responses.parquet")
    targets = spark.read.parquet(f"{sf0001}/population_targets.parquet").where("level_label <> 'Asian'")
    targets.write.parquet(str(tmp_path / "population_targets.parquet"))
    rows = {r.race: r for r in race_level_shares(spark, str(tmp_path)).collect()}
    assert rows["Asian"].target is None and rows["White"].target is not None
    assert abs(sum(r.share for r in rows.values()) - 1) < 1e-9
