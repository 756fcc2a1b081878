"""Column functions: casts, recoders, text helpers."""

import math

import pytest

from surveyspark.functions import casts, recode, text
from surveyspark.functions.distributions import f_upper_p
from surveyspark import presets


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def column(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_cast_coerce(spark):
    df = one_col(spark, ["5", "5.", "1e1", "5/7", "5d", "NaN", "", " 4.5 ", "٣", None, "-2"])
    assert column(df, casts.cast_coerce("v")) == [5.0, 5.0, 10.0, None, None, None, None, 4.5,
                                                    None, None, -2.0]


def test_cast_strict_raises_on_malformed_text(spark):
    df = one_col(spark, ["1", "abc"])
    with pytest.raises(Exception):
        column(df, casts.cast_strict("v"))
    assert column(one_col(spark, ["1", None, " 2 "]), casts.cast_strict("v")) == [1.0, None, 2.0]


def test_nan_to_null(spark):
    df = one_col(spark, [1.0, float("nan"), None], "double")
    assert column(df, casts.nan_to_null("v")) == [1.0, None, None]


def test_null_sentinel_switch(spark):
    df = one_col(spark, [0.0, 30.0, None], "double")
    assert column(df, casts.null_sentinel("v")) == [None, 30.0, None]
    assert column(df, casts.null_sentinel("v", enabled=False)) == [0.0, 30.0, None]


def test_recode_education(spark):
    df = one_col(spark, [6.0, 7.0, 10.0, 11.0, 12.0, 6.5, None, float("nan")], "double")
    hs, sc, ba, ma = presets.EDUCATION_LEVELS
    assert column(df, recode.recode_education("v")) == [hs, sc, sc, ba, ma, ma, None, None]
    assert column(df, recode.recode_education("v", missing=ma))[-2:] == [ma, ma]


def test_recode_ranges_labels_null_as_missing(spark):
    df = one_col(spark, [1.0, 5.0, None], "double")
    ranges = [(None, 2.0, "low")]
    assert column(df, recode.recode_ranges("v", ranges, default="rest", missing="none")) == ["low", "rest", "none"]
    assert column(df, recode.recode_ranges("v", ranges, default="rest")) == ["low", "rest", None]


def test_f_tail_matches_closed_forms():
    for f, d in [(0.01, 3), (1.0, 10), (3.0, 10), (40.0, 500), (2.0, 1e13)]:
        assert f_upper_p(f, 2, d) == pytest.approx(math.exp(-d / 2 * math.log1p(2 * f / d)), rel=1e-10)
    # one numerator degree: the two-sided tail of Student's t, here Cauchy, then normal
    assert f_upper_p(4.0, 1, 1) == pytest.approx(1 - 2 / math.pi * math.atan(2), rel=1e-10)
    assert f_upper_p(1.96 ** 2, 1, 1e13) == pytest.approx(math.erfc(1.96 / math.sqrt(2)), rel=1e-9)
    # three: chi-square over 3 in the limit
    limit = math.erfc(math.sqrt(1.5)) + math.sqrt(6 / math.pi) * math.exp(-1.5)
    assert f_upper_p(1.0, 3, 1e13) == pytest.approx(limit, rel=1e-9)
    assert f_upper_p(1.0, 4000, 4000) == pytest.approx(0.5, rel=1e-9)
    assert f_upper_p(0.0, 3, 9) == 1.0 and f_upper_p(1e-9, 1, 50) < 1.0


def test_recode_race_detailed(spark):
    df = one_col(spark, [1.0, 5.0, 2.9, None], "double")
    assert column(df, recode.recode_race_detailed("v")) == [
        "American Indian or Alaska Native", "White", "White", None]
    assert column(df, recode.recode_race_detailed("v", missing="White"))[-1] == "White"


def test_recode_race_collapsed(spark):
    df = one_col(spark, [1.0, 4.0, 2.9, None, 3.0, 6.0, float("nan")], "double")
    assert column(df, recode.recode_race_collapsed("v")) == [
        "White", "White", "Asian", None, "Black or African American", "Hispanic or Latino", None]
    assert column(df, recode.recode_race_collapsed("v", default=None))[0] is None


def test_recode_gender(spark):
    df = one_col(spark, ["1.0", "2", " Woman ", "BOY", "3", "MALE\n", "Female\t", "ｍａｌｅ",
                         "Non-binary", "", None, "prefer not to say"])
    assert column(df, recode.recode_gender("v")) == [
        "Male", "Female", "Female", "Male", None, "Male", "Female", None, None, None, None, None]


def test_recode_immigration(spark):
    df = one_col(spark, ["2", "1.0", " 1 ", "3", "unknown", None, "2.0"])
    assert column(df, recode.recode_immigration("v")) == [
        "Immigrant", None, "Non-immigrant", None, None, None, None]
    nums = one_col(spark, [1.9, 3.0], "double")
    assert column(nums, recode.recode_immigration_numeric("v")) == ["Non-immigrant", None]


def test_extract_score(spark):
    # Replies below are made up for the test.
    df = one_col(spark, ["Score: 5", "Score:", "none", "Score: 3 score: 4", "**Score:** 5",
                         "Sure. SCORE:  6 ", "line\nscore:\n 2\n", None])
    assert column(df, text.extract_score("v")) == ["5", "", None, "3 score: 4", "** 5", "6", "2", None]
    assert column(df, text.has_marker("v")) == [True, True, False, True, True, True, True, False]


def test_format_test_and_percent(spark):
    df = spark.createDataFrame([(0, 4.2, 3, 120, 0.007), (1, 32.1, 3, 13547, 0.0000001)],
                               "i int, f double, q long, d long, p double")
    got = column(df, text.format_test("Adjusted", "f", "q", "d", "p"))
    assert got == ["Adjusted: F(3, 120) = 4.20, p = 0.007", "Adjusted: F(3, 13547) = 32.10, p < 0.001"]
    shares = one_col(spark, [0.41762, 0.5], "double")
    assert column(shares, text.format_percent("v")) == ["41.8%", "50.0%"]
