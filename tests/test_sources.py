"""Sources and sinks by exact round trips through fresh folders."""

import io
import os
import zipfile

import pytest

from surveyspark.operators.columns import MissingColumnsError, rename_columns
from surveyspark.sources.csv import read_csv
from surveyspark.sources.jsonl import append_jsonl, read_jsonl
from surveyspark.sources.tables import read_csv_table, write_table
from surveyspark.sources.workbooks import parse_workbook, read_workbooks

SCHEMA = "id long, name string, note string, score double"
ROWS = [(1, "plain", "a, b", 1.5), (2, " padded ", 'say "hi"', None), (3, "Zoë ü", "two\nlines", 2.0),
        (4, None, "NA", 3.0)]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = write_table(df, str(tmp_path / "t"), fmt="csv")
    back = read_csv_table(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_reader_nulls_tokens_only_in_text(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = write_table(df, str(tmp_path / "t"), fmt="csv")
    back = {r["id"]: r for r in read_csv(spark, path, df.schema, multi_line=True).collect()}
    assert back[4]["note"] is None and back[2]["name"] == " padded " and back[3]["note"] == "two\nlines"


def test_csv_reader_finds_columns_by_heading(spark, tmp_path):
    (tmp_path / "a.csv").write_text("extra,note,id\n9,first,1\n8,NA,2\n")
    got = read_csv(spark, str(tmp_path / "a.csv"), spark.createDataFrame([], "id long, note string").schema)
    assert got.columns == ["id", "note"] and sorted(got.collect()) == [(1, "first"), (2, None)]
    with pytest.raises(Exception, match="absent"):
        read_csv(spark, str(tmp_path / "a.csv"), spark.createDataFrame([], "absent long").schema).collect()


def test_csv_files_with_different_headers_are_read_together(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,"the\nnote",extra\n1,first,x\n')
    (tmp_path / "b.csv").write_text('extra,id,"the\nnote"\n"a, b",2,"two\nlines"\n,3,\n')
    (tmp_path / "empty.csv").write_text("")
    schema = spark.createDataFrame([], "id long, note string").schema
    got = read_csv(spark, str(tmp_path), schema, multi_line=True, headings={"the\nnote": "note", "unused": "id2"})
    assert sorted(got.collect(), key=lambda r: r["id"]) == [(1, "first"), (2, "two\nlines"), (3, None)]
    (tmp_path / "c.csv").write_text("id,other\n4,x\n")
    with pytest.raises(MissingColumnsError, match=r"c.csv is missing required columns \['note'\]; available .*'other'"):
        read_csv(spark, str(tmp_path), schema, headings={"the\nnote": "note"})


def test_parquet_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = write_table(df, str(tmp_path / "p"), fmt="parquet")
    assert sorted(spark.read.parquet(path).collect()) == sorted(df.collect())


def test_jsonl_append_keeps_earlier_files(spark, tmp_path):
    path = str(tmp_path / "log")
    a = spark.createDataFrame(ROWS[:2], SCHEMA)
    b = spark.createDataFrame(ROWS[2:] + ROWS[:1], SCHEMA)
    append_jsonl(a, path)
    def data_files():
        return {f: os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path)
                if f.startswith("part-")}

    before = data_files()
    append_jsonl(b, path)
    after = data_files()
    assert before and all(after[f] == t for f, t in before.items())
    assert len(after) > len(before)
    back = read_jsonl(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(a.collect() + b.collect())


def _xlsx(header, rows):
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, int):
            return f'<c r="{ref}"><v>{v}</v></c>'
        s = str(v).replace("&", "&amp;").replace("<", "&lt;")
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{s}</t></is></c>'
    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate([header, *rows], start=1))
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                    '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                    '</Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbooks(spark, tmp_path):
    header = ["task_id", "task", "task_type"]
    (tmp_path / "a.xlsx").write_bytes(_xlsx(header, [[1, "Sort logs, & file", "Core"], [2, "Zoë", None]]))
    (tmp_path / "b.xlsx").write_bytes(_xlsx(["task", "task_id", "task_type"], [["Long " * 50, 3, "Supplemental"]]))
    got = read_workbooks(spark, str(tmp_path / "*.xlsx"), spark.createDataFrame([], "task_id long, task string, task_type string").schema)
    rows = sorted(got.collect())
    assert [r["task_id"] for r in rows] == [1, 2, 3]
    assert rows[0]["task"] == "Sort logs, & file" and rows[1]["task_type"] is None
    assert rows[2]["task"] == "Long " * 50
    (tmp_path / "d.xlsx").write_bytes(_xlsx(header, [["4.0", "x", None], ["4.5", "y", None]]))
    typed = read_workbooks(spark, str(tmp_path / "d.xlsx"), got.schema)
    assert [r["task_id"] for r in typed.where("task = 'x'").collect()] == [4]
    with pytest.raises(Exception, match="holds a fraction: 4.5"):
        typed.collect()
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "c.xlsx").write_bytes(_xlsx(["task"], [["x"]]))
    with pytest.raises(Exception, match="task_id"):
        read_workbooks(spark, str(tmp_path / "bad" / "*.xlsx"), got.schema).collect()


def test_workbook_rows_are_read_one_at_a_time():
    import tracemalloc
    content = _xlsx(["id", "task"], [[n, f"task {n}"] for n in range(20_000)])
    tracemalloc.start()
    assert sum(1 for _ in parse_workbook(content)) == 20_001
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2_000_000


def test_mapped_columns_are_renamed_and_the_rest_kept(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a long, `b.c` string, d double")
    out = rename_columns(df, {"a": "id", "b.c": "note", "absent": "z"})
    assert out.columns == ["id", "note", "d"] and out.collect() == [(1, "x", 2.0)]
    assert rename_columns(df, {}).columns == df.columns
