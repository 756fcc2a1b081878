"""The analytic sample from CSV exports whose columns differ from the declared ones."""

import csv
import io
import random

import pytest

from surveyspark.operators.columns import MissingColumnsError
from surveyspark.operators.weights import WeightingError
from surveyspark.plans.responses import EmptySampleError, prepare_sample, sample_from_csv

COLUMNS = "respondent_id long, objective string, subjective string, race double, education double, gender string, " \
          "age string, immigration_status string, panel string"
HEADINGS = {"Rating": "objective", "Race": "race"}


def people(n=400):
    # made-up answers, some of them unreadable on purpose
    rng = random.Random(5)
    pick = rng.choice
    return [(i, pick(["1.5", "3", " 4.25 ", "NA", "6", "5"]), pick(["1", "2", "7", "5", "7+"]), pick([2.0, 3.0, 5.0, 6.0]),
             pick([3.0, 8.0, 11.0, 12.0, None]), pick(["1", "2", "Woman\n", "3"]), pick(["20", "35", "0", "64"]),
             pick(["1", "2"]), pick(["a, b", 'say "x"', None])) for i in range(n)]


def export(folder, name, rows, order, headings=HEADINGS):
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    heading = {v: k for k, v in headings.items()}
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow([heading.get(names[i], names[i]) for i in order] + ["notes"])
    for r in rows:
        w.writerow([r[i] for i in order] + ['a "quoted"\nnote, with more'])
    (folder / name).write_text(out.getvalue())


def test_files_in_any_column_order_give_the_sample_of_the_table(spark, tmp_path):
    rows = people()
    export(tmp_path, "a.csv", rows[:150], range(9))
    export(tmp_path, "b.csv", rows[150:], [8, 3, 1, 0, 7, 5, 6, 2, 4])
    got = sample_from_csv(spark, str(tmp_path), HEADINGS, carry=("panel",)).toPandas().sort_values("respondent_id")
    renamed = spark.createDataFrame(rows, COLUMNS).withColumnsRenamed({v: k for k, v in HEADINGS.items()})
    want = prepare_sample(renamed, columns={**HEADINGS, "absent": "x"}, carry=("panel",)).toPandas().sort_values("respondent_id")
    assert 50 < len(got) < 400 and list(got.columns) == list(want.columns)
    for c in got:
        if c.endswith("_z") or c == "weight":
            assert abs(got[c].to_numpy() - want[c].to_numpy()).max() < 1e-12
        else:
            assert got[c].fillna("-").tolist() == want[c].fillna("-").tolist()


def test_exports_without_a_usable_sample_fail(spark, tmp_path):
    rows = people()
    for name in ("empty", "level", "column"):
        (tmp_path / name).mkdir()
    export(tmp_path / "empty", "a.csv", [(*r[:1], "NA", *r[2:]) for r in rows], range(9))
    with pytest.raises(EmptySampleError):
        sample_from_csv(spark, str(tmp_path / "empty"), HEADINGS)
    export(tmp_path / "level", "a.csv", [r for r in rows if r[3] != 2.0], range(9))
    with pytest.raises(WeightingError, match="Asian"):
        sample_from_csv(spark, str(tmp_path / "level"), HEADINGS)
    export(tmp_path / "column", "a.csv", rows, range(8))
    with pytest.raises(MissingColumnsError, match="panel"):
        sample_from_csv(spark, str(tmp_path / "column"), HEADINGS, carry=("panel",))
