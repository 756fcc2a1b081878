"""The public survey: nobody stands out, and as much as possible is shown."""

import random
from collections import Counter

from surveyspark.plans.release import anonymous_survey_release, release_alike


def test_rounds_match_brute_force(spark):
    # made-up respondents; one occupation holds half of them
    rng = random.Random(2)
    pick = rng.choice
    rows = [(i, pick(["a", "b", None]), pick(["x", "y"]), pick(["m", None]), pick([1.0, 2.0, None]),
             pick(["11-1111.00"] * 6 + ["11-1111.01", "11-2222.00", "12-1111.00", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, race string, education string, gender string, objective double, occupation string")
    got = {r["id"]: (r["release_round"], r["occupation"]) for r in release_alike(df, 7).collect()}
    left, want = rows, {}
    for number, length in enumerate((99, 7, 2, 0), start=1):
        joining = [r for r in left if number == 4 or r[5] is not None]
        key = lambda r: (*r[1:5], r[5][:length] if number < 4 else None)
        count = Counter(map(key, joining))
        want |= {r[0]: (number, key(r)[-1]) for r in joining if count[key(r)] >= 7}
        left = [r for r in left if r[0] not in want]
    want |= {r[0]: (None, r[5]) for r in left}
    assert got == want and {v[0] for v in want.values()} == {1, 2, 3, 4, None}
    assert release_alike(df.where("false")).count() == 0


def test_released_survey_rows_agree_with_four_others(spark, sf0001):
    out = anonymous_survey_release(spark, sf0001)
    assert "respondent_id" not in out.columns
    groups = out.groupBy("release_round", "race", "education", "gender", "occupation", "objective").count()
    assert groups.agg({"count": "min"}).first()[0] >= 5
