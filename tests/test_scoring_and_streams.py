"""Scoring with stub scorers, resumes, score-cell merges and streaming ingest."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.operators.scoring import score_rows
from surveyspark.plans import cells
from surveyspark.plans.scores import rerun_agreement
from surveyspark.plans.scoring import refresh_objective_scores, score_catalogue, score_in_batches, score_tasks
from surveyspark.streaming import ingest
from surveyspark.streaming.correlation import run_race_correlation
from surveyspark.streaming.ingest import ingest_responses, read_ingested


def silent_factory():
    # A made-up scorer that never writes the marker.
    return lambda system, user, attempt, context=None: "I would rather not say."


def test_retries_stop_at_max_attempts(spark):
    req = spark.createDataFrame([(1, "s", "u")], "k long, system string, user string")
    r = score_rows(req, silent_factory, ["k"], max_attempts=3).collect()[0]
    assert r["attempts"] == 3 and r["status"] == "exhausted" and r["score"] is None


def second_try_factory():
    # A made-up scorer that answers on its second attempt.
    return lambda system, user, attempt, context=None: None if attempt == 1 else f"Score: {len(user) % 7 + 1}"


def test_resume_scores_only_missing_cells(spark, tmp_path):
    tasks = spark.createDataFrame([(i, f"task {i}") for i in range(1, 21)], "task_id long, task string")
    log = str(tmp_path / "log")
    full = score_tasks(spark, tasks, second_try_factory, log, max_attempts=3, calls_per_commit=40)
    assert full.count() == 80 and full.filter("attempts = 2 AND status = 'scored'").count() == 80

    def refusing_factory():
        def scorer(system, user, attempt, context=None):
            return "Score: 9"  # a saved cell that is asked again would add a row
        return scorer

    again = score_tasks(spark, tasks, refusing_factory, log, max_attempts=3, calls_per_commit=40)
    assert again.count() == 80


def test_cell_merge_is_idempotent(spark, tmp_path):
    t0 = dt.datetime(2026, 11, 22)
    rows = [(1, 10, "t", "1 year", "3", 1, t0), (2, 10, "t", "1 year", "5", 2, t0 + dt.timedelta(1)),
            (3, 11, "u", "1 year", None, 1, t0), (4, None, "v", "5 years", "4", 1, t0)]
    log = spark.createDataFrame(rows, "entry_id long, task_id long, task string, horizon string, "
                                      "score string, run_id int, logged_at timestamp")
    table = str(tmp_path / "cells")
    assert cells.current_scores(spark, table).count() == 0
    cells.merge_scores(table, log)
    first = cells.current_scores(spark, table).collect()
    cells.merge_scores(table, log.filter("run_id = 2"))
    again = cells.current_scores(spark, table).collect()
    assert sorted(first) == sorted(again)
    assert [(r["task_id"], r["score"], r["runs"]) for r in first] == [(10, "3", 2)]


def test_stream_ingest_keeps_latest_and_survives_restart(spark, tmp_path):
    t0 = dt.datetime(2026, 11, 1)
    cols = ("respondent_id long, panel string, occupation_code string, objective string, subjective string, "
            "race double, education double, gender string, age string, immigration_status string, "
            "submitted_at timestamp, received_at timestamp")
    early = [(1, "p", None, "4.5", "4", 2.0, 11.0, "1", "40", "1", t0, t0),
             (2, "p", None, "abc", "5", None, 3.0, "Woman", "0", "2", t0, t0)]
    late = [(1, "p", None, "6", "7", 3.0, 12.0, "2", "41", "2", t0, t0 + dt.timedelta(days=4))]
    src = str(tmp_path / "src")
    first = spark.createDataFrame(early, cols)
    first.write.parquet(f"{src}/a")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    schema = first.schema
    ingest_responses(spark, f"{src}/*", schema, table, ckpt)
    spark.createDataFrame(late, cols).write.parquet(f"{src}/b")
    ingest_responses(spark, f"{src}/*", schema, table, ckpt)
    ingest_responses(spark, f"{src}/*", schema, table, ckpt)
    got = {r["respondent_id"]: r for r in read_ingested(spark, table).collect()}
    assert len(got) == 2
    assert got[1]["objective"] == 6.0 and got[1]["race"] == "Black or African American"
    assert got[2]["objective"] is None and got[2]["age"] is None and got[2]["gender"] == "Female"
    # A later batch folder without a commit marker, as a write cut short leaves it.
    import os
    from surveyspark.streaming.ingest import BATCH_PREFIX, clean_batch
    torn = f"{table}/{BATCH_PREFIX}{999999999:09d}"
    clean_batch(spark.createDataFrame(
        [(1, "p", None, "1", "1", 6.0, 1.0, "1", "30", "1", t0, t0 + dt.timedelta(days=9))], cols)
    ).write.parquet(torn)
    os.remove(os.path.join(torn, "_SUCCESS"))
    assert read_ingested(spark, table).filter("respondent_id = 1").first()["objective"] == 6.0
    corr = run_race_correlation(spark, f"{src}/*", schema, str(tmp_path / "out"), str(tmp_path / "ck2"))
    assert {r["race"]: r["n"] for r in corr.collect()} == {"Asian": 1, "Black or African American": 1}


def test_larger_ingested_tables_are_read_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 50)
    first = spark.range(1000).select(
        F.when(F.col("id") > 0, F.col("id")).alias("respondent_id"), F.timestamp_seconds("id").alias("received_at"),
        F.timestamp_seconds("id").alias("submitted_at"), F.lit("first").alias("race"))
    later = first.where("respondent_id IS NULL OR respondent_id % 2 = 0").withColumns(
        {"received_at": F.timestamp_seconds(F.lit(5000)), "race": F.lit("later")})
    for n, batch in enumerate((first, later)):
        batch.write.parquet(f"{tmp_path}/{ingest.BATCH_PREFIX}{n:09d}")
    got = read_ingested(spark, str(tmp_path))
    assert got.rdd.getNumPartitions() == 30
    assert {(r["respondent_id"], r["race"]) for r in got.collect()} == {
        (i or None, "first" if i % 2 else "later") for i in range(1000)}
    assert got.count() == 1000


def test_cell_merge_matches_brute_force_with_a_hot_cell(spark, tmp_path):
    # Made-up log: cell (7, '1 year') is retried 300 times across three runs, entries tie on
    # logged_at, some scores are NULL and one task_id is NULL.
    t0 = dt.datetime(2026, 11, 22)
    rows, entry = [], 0
    for i in range(300):
        entry += 1
        rows.append((entry, 7, "hot", "1 year", None if i % 7 == 0 else str(i % 5),
                     1 + i % 3, t0 + dt.timedelta(minutes=i // 2)))
    for task in range(1, 6):
        for h in ("1 year", "5 years"):
            for run in (1, 2):
                entry += 1
                rows.append((entry, task, f"task {task}", h, str(task + run), run,
                             t0 + dt.timedelta(hours=run)))
    rows.append((entry + 1, None, "orphan", "1 year", "3", 1, t0))
    log = spark.createDataFrame(rows, "entry_id long, task_id long, task string, horizon string, "
                                      "score string, run_id int, logged_at timestamp")
    table = str(tmp_path / "cells")
    for part in (0, 1):  # every run arrives in two parts
        cells.merge_scores(table, log.filter(f"entry_id % 2 = {part}"))
    got = {(r["task_id"], r["horizon"]): r for r in cells.current_scores(spark, table).collect()}
    want = {}
    for e, t, task, h, score, run, at in rows:
        if t is None or score is None:
            continue
        key = (t, h)
        first, runs = want.get(key, (None, set()))
        if first is None or (at, e) < (first[0], first[1]):
            first = (at, e, score)
        want[key] = (first, runs | {run})
    assert set(got) == set(want)
    for key, ((at, e, score), runs) in want.items():
        assert (got[key]["score"], got[key]["entry_id"], got[key]["runs"]) == (score, e, len(runs))


def test_stream_correlation_resumes_and_ignores_uncommitted_results(spark, tmp_path):
    from surveyspark.streaming.correlation import RESULT_PREFIX, read_result
    cols = "objective string, subjective string, race double"
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = spark.createDataFrame([("1", "2", 2.0), ("2", "3", 2.0), ("3", "3", 2.0)], cols)
    first.write.parquet(f"{src}/a")
    one = {r["race"]: r["n"] for r in run_race_correlation(spark, f"{src}/*", first.schema, out, ckpt).collect()}
    assert one == {"Asian": 3}
    spark.createDataFrame([("4", "5", 2.0), ("x", "1", 3.0), ("5", "6", 5.0)], cols).write.parquet(f"{src}/b")
    both = {r["race"]: r for r in run_race_correlation(spark, f"{src}/*", first.schema, out, ckpt).collect()}
    assert {k: v["n"] for k, v in both.items()} == {"Asian": 4, "White": 1}
    x, y = [1.0, 2.0, 3.0, 4.0], [2.0, 3.0, 3.0, 5.0]
    mx, my = sum(x) / 4, sum(y) / 4
    sxy = sum((a - mx) * (b - my) for a, b in zip(x, y))
    r = sxy / (sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y)) ** 0.5
    assert abs(both["Asian"]["r"] - r) < 1e-12
    # A later result folder without a commit marker, as a write cut short leaves it.
    spark.createDataFrame([("Asian", 99)], "race string, n long").write.parquet(
        f"{out}/{RESULT_PREFIX}{999999999:09d}")
    import os
    os.remove(os.path.join(out, f"{RESULT_PREFIX}{999999999:09d}", "_SUCCESS"))
    again = {r["race"]: r["n"] for r in read_result(spark, out).collect()}
    assert again == {"Asian": 4, "White": 1}


def test_cell_merge_never_rewrites_earlier_files(spark, tmp_path):
    import os
    t0 = dt.datetime(2026, 11, 22)
    schema = ("entry_id long, task_id long, task string, horizon string, score string, run_id int, "
              "logged_at timestamp")
    run1 = spark.createDataFrame([(1, 10, "t", "1 year", "3", 1, t0), (2, 11, "u", "1 year", "4", 1, t0)], schema)
    run2 = spark.createDataFrame([(3, 10, "t", "1 year", "6", 2, t0 - dt.timedelta(1)),
                                  (4, 12, "v", "5 years", "2", 2, t0)], schema)
    table = str(tmp_path / "cells")
    cells.merge_scores(table, run1)
    before = {f: os.stat(os.path.join(table, f)).st_mtime_ns for f in os.listdir(table) if f.startswith("part")}
    cells.merge_scores(table, run2)
    assert {f: os.stat(os.path.join(table, f)).st_mtime_ns for f in before} == before
    # Files of a write cut short stay in the committer's temporary folder and are not read.
    run1.write.parquet(os.path.join(table, "_temporary", "0", "cut"))
    got = {r["task_id"]: (r["score"], r["runs"]) for r in cells.current_scores(spark, table).collect()}
    assert got == {10: ("6", 2), 11: ("4", 1), 12: ("2", 1)}


def outage_factory():
    # A made-up client: task 1 always fails, task 2 fails once, task 3 never writes the marker.
    def scorer(system, user, attempt, context=None):
        if "task 1" in user or ("task 2" in user and attempt == 1):
            raise TimeoutError("no answer")
        return "no idea" if "task 3" in user else "Score: 5"
    return scorer


def test_client_errors_are_retried_and_left_for_the_next_run(spark, tmp_path):
    tasks = spark.createDataFrame([(i, f"task {i}") for i in (1, 2, 3)], "task_id long, task string")
    log = str(tmp_path / "log")
    got = {(r["task_id"], r["attempts"], r["status"], r["score"])
           for r in score_tasks(spark, tasks, outage_factory, log, max_attempts=3, calls_per_commit=40).collect()}
    assert got == {(2, 2, "scored", "5"), (3, 3, "exhausted", None)}
    again = score_tasks(spark, tasks, second_try_factory, log, max_attempts=3, calls_per_commit=40)
    assert again.filter("task_id = 1 AND status = 'scored'").count() == 4 and again.count() == 12


def test_a_two_second_outage_loses_no_cell(spark, tmp_path):
    import time
    until = time.time() + 2.0

    def factory():
        # A made-up client that is down for two seconds.
        def scorer(system, user, attempt, context=None):
            if time.time() < until:
                raise ConnectionError("down")
            return "Score: 3"
        return scorer

    tasks = spark.createDataFrame([(i, f"task {i}") for i in range(5)], "task_id long, task string")
    assert score_tasks(spark, tasks, factory, str(tmp_path / "log")).where("status = 'scored'").count() == 20


def test_a_catalogue_is_scored_through_outages_and_resumed(spark, tmp_path):
    import time

    def factory():
        # A made-up client that is down for its first second; it refuses one task and one occupation.
        up = []

        def scorer(system, user, attempt, context=None):
            up.append(time.time())
            if up[-1] - up[0] < 1:
                raise ConnectionError("down")
            return "no" if "refuse" in user else "Score: six" if "vague" in user else f"Score: {attempt + 3}"
        return scorer

    occupations = spark.createDataFrame([("a", "One", None), ("b", "refuse", "x"), ("c", "Three", "x")],
                                        "occupation_code string, title string, description string")
    tasks = spark.createDataFrame([(1, "a", "sort"), (2, "a", "vague"), (3, "b", "refuse")], "task_id long, occupation_code string, task string")

    def run(made):
        out = score_catalogue(spark, occupations, tasks, made, str(tmp_path / "run"), max_attempts=1, calls_per_commit=5)
        return {r["occupation_code"]: (r["familiarity"], r["score_1_year"], r["score_20_years"], r["unanswered"]) for r in out.collect()}

    want = {"a": (4.0, 4.0, 4.0, 0), "b": (None, None, None, 5), "c": (4.0, None, None, 0)}
    assert run(factory) == want
    assert run(lambda: lambda *a, **k: "Score: 1") == want  # nothing is asked again


def test_a_stopped_job_keeps_all_batches_but_one(spark):
    req = spark.range(100).selectExpr("id AS k", "'s' AS system", "'u' AS user")
    sizes = []

    def save(scored):
        if len(sizes) == 3:
            raise KeyboardInterrupt  # stands for whatever stops the job
        sizes.append(scored.count())

    with pytest.raises(KeyboardInterrupt):
        score_in_batches(req, ["k"], (), second_try_factory, save, calls_per_commit=10)
    assert len(sizes) == 3 and max(sizes) < 30


def test_a_stopped_run_keeps_what_its_tasks_finished(spark, tmp_path):
    import time

    def factory():
        # A made-up client that ends its process at one task, after the others have been scored.
        def scorer(system, user, attempt, context=None):
            if "task 7\n" in user:
                time.sleep(4)
                raise SystemExit
            return "Score: 4"
        return scorer

    tasks = spark.createDataFrame([(i, f"task {i}") for i in range(40)], "task_id long, task string")
    log = str(tmp_path / "log")
    with pytest.raises(Exception):
        score_tasks(spark, tasks, factory, log, partitions=40)
    saved = spark.read.json(log)
    assert 0 < saved.count() < 160 and saved.select("task_id", "horizon").distinct().count() == saved.count()
    assert score_tasks(spark, tasks, lambda: lambda *a, **k: "Score: 5", log).count() == 160


def test_a_scorer_serves_many_tasks(spark):
    import uuid
    req = spark.range(400).selectExpr("id AS k", "'s' AS system", "'u' AS user")

    def factory():
        name = uuid.uuid4().hex  # one per scorer
        return lambda *a, **k: f"Score: {name}"
    assert score_rows(req, factory, ["k"], partitions=80).select("score").distinct().count() < 40


def test_refresh_asks_only_about_new_cells(spark, tmp_path):
    # A made-up catalogue: task 1 is known for one horizon, task 2 was reworded, task 3 never gets a score.
    t0 = dt.datetime(2026, 11, 22)
    tasks = spark.createDataFrame([(1, "o1", "One", "sort mail"), (2, "o1", "One", "new text"), (3, "o2", "Two", "refuse")],
                                  "task_id long, occupation_code string, title string, task string")
    log = str(tmp_path / "log")
    rows = [(5, 1, "sort mail", "1 year", "junk", 1, t0), (6, 2, "old text", "1 year", "7", 1, t0),
            (7, None, "x", "1 year", "7", 1, t0)]
    spark.createDataFrame(rows, "entry_id long, task_id long, task string, horizon string, score string, run_id int, "
                                "logged_at timestamp").write.parquet(log)

    def factory():
        return lambda system, user, attempt, context=None: "no" if "refuse" in user else "Score: 4"

    def refresh(name):
        out = refresh_objective_scores(spark, tasks, log, factory, str(tmp_path / name), max_attempts=2, calls_per_commit=3)
        return {r["occupation_code"]: (r["score_1_year"], r["score_5_years"], r["asked"], r["answered"]) for r in out.collect()}

    assert refresh("first") == {"o1": (4.0, 4.0, 7, 7), "o2": (None, None, 4, 0)}
    assert refresh("second") == {"o1": (4.0, 4.0, 0, 0), "o2": (None, None, 4, 0)}
    extended = spark.read.parquet(log)
    assert extended.count() == 10 and extended.select("entry_id").distinct().count() == 10
    assert extended.where("run_id = 1").exceptAll(spark.createDataFrame(rows, extended.schema)).count() == 0
    assert extended.where("run_id > 1").agg(F.min("entry_id")).first()[0] > 7


def test_rerun_agreement_matches_brute_force(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2026, 11, 22)
    rows = [(n, rng.choice([None, 1, 2, 3, 4, 5, 6]), rng.choice(["a", "b"]), rng.choice(["1 year", "5 years"]),
             rng.choice(["3", " 3.0 ", "4", "6", "9", "5/7", ""]), rng.choice([1, 2, 3]),
             t0 + dt.timedelta(minutes=rng.randrange(40))) for n in range(200)]
    log = spark.createDataFrame(rows, "entry_id long, task_id long, task string, horizon string, score string, "
                                      "run_id int, logged_at timestamp")
    first, runs = {}, {}
    for entry, task_id, task, horizon, score, run, at in sorted(rows, key=lambda r: (r[6], r[0])):
        if task_id is not None:
            first.setdefault((task_id, task, horizon), (run, score))
            runs.setdefault((task_id, task, horizon, run), score)
    want = {}
    for (*cell, run), score in runs.items():
        used_run, used = first[tuple(cell)]
        if run != used_run:
            want.setdefault((cell[2], run), []).append((used, score))
    got = {(r["horizon"], r["run_id"]): r for r in rerun_agreement(log).collect()}
    assert set(got) == set(want)
    for key, pairs in want.items():
        numbers = [(float(a), float(b)) for a, b in pairs if a not in ("5/7", "") and b not in ("5/7", "")]
        row, gaps = got[key], [b - a for a, b in numbers]
        assert (row["pairs"], row["compared"]) == (len(pairs), len(numbers))
        assert row["agreement"] == pytest.approx(gaps.count(0) / len(gaps))
        assert row["mean_difference"] == pytest.approx(sum(gaps) / len(gaps))
        assert row["mean_abs_difference"] == pytest.approx(sum(map(abs, gaps)) / len(gaps))
        constant = any(len(set(side)) < 2 for side in zip(*numbers))
        assert row["r"] == (None if constant else pytest.approx(np.corrcoef(*zip(*numbers))[0, 1]))
    alone = rerun_agreement(log.where("entry_id < 2"))
    assert alone.count() == 0


def test_calls_are_spread_over_tasks(spark):
    from pyspark import TaskContext
    req = spark.range(200).selectExpr("id AS k", "'s' AS system", "'u' AS user").coalesce(1)

    def where():
        return lambda *a, **k: f"Score: {TaskContext.get().partitionId()}"
    assert score_rows(req, where, ["k"], partitions=4).select("score").distinct().count() > 1


def test_requests_can_stay_in_their_partitions(spark):
    from pyspark import TaskContext
    req = spark.range(200).selectExpr("id AS k", "'s' AS system", "'u' AS user").repartition(3, "k")

    def where():
        return lambda *a, **k: f"Score: {TaskContext.get().partitionId()}"
    got = score_rows(req, where, ["k"], partitions=0)
    assert got.rdd.getNumPartitions() == 3
    assert got.select("k", F.col("score").cast("int")).exceptAll(req.select("k", F.spark_partition_id())).count() == 0


def test_requests_are_scored_without_being_written_first(spark, tmp_path, monkeypatch):
    from surveyspark.plans import scoring
    monkeypatch.setattr(scoring, "materialize", None)
    tasks = spark.createDataFrame([(i, f"task {i}") for i in range(5)], "task_id long, task string")
    for partitions, more in ((None, 5), (0, 8), (0, 8)):  # the last two go on with the log
        tasks = tasks.unionByName(spark.range(5, more).selectExpr("id AS task_id", "'more' AS task")).dropDuplicates(["task_id"])
        log = score_tasks(spark, tasks, second_try_factory, str(tmp_path / "log"), partitions=partitions, calls_per_commit=4)
        assert log.count() == log.select("task_id", "horizon").distinct().count() == 4 * more


def test_scores_are_cut_where_the_marker_is(spark):
    from surveyspark.functions.text import extract_score
    # Made-up replies; a capital I with a dot has two characters in lower case.
    replies = ["Score: 5", "\u0130\u0130 sCoRe:\u00a04\n", "\U0001f600 SCORE:3 score: 2", "score:", "none", None, "\u0130", "a\nScore:\n6 b \n"]
    req = spark.createDataFrame([(i, "s", "u", r) for i, r in enumerate(replies)], "k long, system string, user string, said string")

    def factory():
        return lambda system, user, attempt, context=None: context
    got = score_rows(req, factory, ["k"], max_attempts=1, context="said").orderBy("k")
    want = [r[0] for r in req.orderBy("k").select(extract_score("said")).collect()]
    assert [r["score"] for r in got.collect()] == want == ["5", "4", "3 score: 2", "", None, None, None, "6 b"]


def test_prompts_name_the_task_the_horizon_and_the_occupation(spark):
    from surveyspark.plans.scoring import familiarity_requests, task_requests
    first = task_requests(spark.createDataFrame([(1, "Sort mail.")], "task_id long, task string")).orderBy("horizon_order").first()
    assert first["user"] == ("Task: Sort mail.\nTime horizon: 1 year\n"
                             "How likely is it that AI replaces this task within the time horizon?")
    assert "1 (very unlikely) to 7 (very likely)" in first["system"] and "Score:" in first["system"]
    row = familiarity_requests(spark.createDataFrame([("a", "Clerk", None)], "occupation_code string, title string, description string")).first()
    assert row["user"].startswith("Occupation: Clerk\nDescription: \n") and "Score:" in row["system"]
