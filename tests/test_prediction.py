"""Scores predicted from task text: they follow the words, and never their own score."""

import datetime as dt
import random

from pyspark.ml import PipelineModel

from surveyspark.plans.prediction import predict_scores, prediction_errors
from surveyspark.presets import HORIZONS

T0 = dt.datetime(2026, 11, 22)
TASKS = "task_id long, occupation_code string, title string, task string"
LOG = "entry_id long, task_id long, task string, horizon string, score string, run_id int, logged_at timestamp"


def made_up(spark, scores):
    """Tables of tasks and scores from ``(text, {horizon: score})`` pairs."""
    tasks = [(i, "o", "t", text) for i, (text, _) in enumerate(scores)]
    log = [(0, i, text, h, s, 1, T0) for i, (text, by) in enumerate(scores) for h, s in by.items()]
    return spark.createDataFrame(tasks, TASKS), spark.createDataFrame(log, LOG)


def predictions(spark, scores, **paths):
    got = predict_scores(*made_up(spark, scores), **paths)
    return got, {(r["task_id"], r["horizon"]): r["predicted"] for r in got.collect()}


def test_words_carry_over_to_other_texts_and_to_new_tasks(spark, tmp_path):
    rng = random.Random(1)
    words = [f"word{n}" for n in range(30)]
    rows = []
    for n in range(600):
        text = " ".join(rng.sample(words, 5)) + (" copies" if n % 2 else " persuades")
        rows.append((text, {h: str(2 + 3 * (n % 2) + i * 0.2) for i, h in enumerate(HORIZONS) if rng.random() < 0.9}))
    got, _ = predictions(spark, rows, model_path=str(tmp_path / "model"), report_path=str(tmp_path / "report"))
    errors = prediction_errors(got).collect()
    assert len(errors) == 4 and all(r["mean_squared_error"] < 0.5 * r["variance"] for r in errors)
    new = spark.createDataFrame([("word1 copies", "1 year"), ("word1 persuades", "1 year")], "task string, horizon string")
    high, low = [r["predicted"] for r in PipelineModel.load(str(tmp_path / "model")).transform(new).collect()]
    assert high - low > 1.5


def test_no_prediction_rests_on_scores_of_its_own_text(spark):
    base = [(f"task number {n}", {h: str(n % 7 + 1) for h in HORIZONS}) for n in range(40)]
    twins = base + [("task number 3", {"1 year": "2"})]
    changed = [(t, {h: "7" for h in by} if t == "task number 3" else by) for t, by in twins]
    (_, before), (_, after) = predictions(spark, twins), predictions(spark, changed)
    assert all(before[3, h] == after[3, h] and before[40, h] == before[3, h] for h in HORIZONS)
    assert before != after and all(1 <= p <= 7 for p in before.values())


def test_few_scores_still_predict_every_other_text(spark):
    for scores in ([("a", {"1 year": "2"}), ("b", {}), ("a", {"1 year": "4"})],
                   [("a", {"1 year": "2", "5 years": "bad"}), ("b", {"1 year": "6"}), ("c", {})], [("a", {}), ("b", {})]):
        _, got = predictions(spark, scores)
        for n, (text, _) in enumerate(scores):
            for h in HORIZONS:
                others = [float(by[h]) for t, by in scores if t != text and by.get(h, "bad") != "bad"]
                assert (got[n, h] is None) == (not others)
