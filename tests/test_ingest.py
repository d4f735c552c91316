"""Specs choose their reader, custom readers run as table functions, and dated sets are read in few jobs."""

from __future__ import annotations

import json
import zipfile

import pytest

from opencatalog.sources import readers
from opencatalog.sources.binary import read_workbooks
from opencatalog.sources.dated import read_dated_files
from opencatalog.sources.ingest import choose_reader, ingest, ingest_all

ATTRIBUTES = [{"id": "num", "type": "text"}, {"id": "cost", "type": "float"},
              {"id": "made", "type": "date", "format": "%Y-%m-%d"}]


def test_settings_go_before_the_format():
    spec = {"url": "x", "format": "CSV", "custom_reader": "r", "agol": True, "multi": True}
    chosen = []
    for setting in ("custom_reader", "agol", "multi", None):
        chosen.append(choose_reader(spec))
        spec = {k: v for k, v in spec.items() if k != setting}
    assert chosen == ["custom", "feature_pages", "dated_set", "csv"]
    for change in ({"format": None}, {"url": None}, {"format": "pdf"}):
        with pytest.raises(ValueError):
            choose_reader(spec | change)


def test_a_named_reader_gives_conformed_rows(spark, tmp_path):
    # Made-up records with legacy artefacts, a missing field and a cost that isn't a number.
    (tmp_path / "a.csv").write_text('num,made,cost\n"1\nA &amp; B",2024-01-02,5\n,,x\n')
    (tmp_path / "b.json").write_text(json.dumps([{"num": " It\u0092s ", "cost": "7.5"}]))
    spec = {"url": str(tmp_path), "format": "csv", "custom_reader": "repaired_permits", "attributes": ATTRIBUTES}
    rows = ingest(spark, spec)
    assert "PythonUDTF" in rows._jdf.queryExecution().toString()
    assert sorted((str(r["num"]), r["cost"], str(r["made"])) for r in rows.collect()) == [
        ("1 A & B", 5.0, "2024-01-02"), ("It's", 7.5, "None"), ("None", None, "None")]


def test_a_reader_of_ones_own(spark, tmp_path, monkeypatch):
    class Lengths:
        """Made-up format: the length of each line is a cost."""

        def eval(self, path: str):
            for line in readers.open_file(path).read().split():
                yield ({"num": line.decode(), "cost": str(len(line)), "unknown": "left out"},)

    monkeypatch.setitem(readers.READERS, "lengths", Lengths)
    (tmp_path / "x y.txt").write_text("one three")
    spec = {"url": str(tmp_path), "format": "txt", "custom_reader": "lengths", "attributes": ATTRIBUTES}
    assert sorted(map(tuple, ingest(spark, spec).collect())) == [("one", 3.0, None), ("three", 5.0, None)]


def test_one_failing_source_leaves_the_others(spark, tmp_path):
    (tmp_path / "good.csv").write_text("num,cost,made\n1,2,2024-05-06\n")
    (tmp_path / "bad.csv").write_text("num\n1\n")
    specs = spark.createDataFrame(
        [(1, "r", str(tmp_path / "good.csv"), "csv"), (2, "r", str(tmp_path / "bad.csv"), "csv"),
         (3, "r", str(tmp_path / "none.csv"), "csv"), (4, "other", str(tmp_path / "good.csv"), "csv"),
         (5, "r", "x", "odt")], "spec_id bigint, resource_id string, url string, format string")
    resources = spark.createDataFrame(
        [("r", [(a["id"], a["type"], a.get("format")) for a in ATTRIBUTES])],
        "resource_id string, attributes array<struct<id: string, type: string, format: string>>")
    found = {r["spec_id"]: r for r in ingest_all(spark, specs, resources).collect()}
    assert json.loads(found[1]["record"]) == {"num": "1", "cost": 2.0, "made": "2024-05-06"}
    for spec, words in ((2, "missing from the source"), (3, "none.csv"), (4, "no data dictionary"), (5, "'odt'")):
        assert words in found[spec]["error"] and found[spec]["record"] is None


def test_a_workbook_is_opened_by_the_task_that_reads_it(spark, tmp_path):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    kind = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    rows = "".join(f'<row r="{i}"><c r="B{i}"><v>{i}</v></c><c r="AA{i}" t="s"><v>{i % 2}</v></c></row>' for i in range(2, 2502))
    with zipfile.ZipFile(tmp_path / "a%20b c.xlsx", "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{kind}"><sheets><sheet name="S" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t> even</t></si><si><r><t>o</t></r><r><t>dd</t></r></si>'
                      "<si><t>num</t></si><si><t>word</t></si></sst>")
        book.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="B1" t="s"><v>2</v></c>'
                      f'<c r="AA1" t="s"><v>3</v></c></row>{rows}</sheetData></worksheet>')
    found = read_workbooks(spark, str(tmp_path), ["word", "num", "none"], sheet="S")
    assert "content" not in found._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
    assert sorted(map(tuple, found.collect())) == sorted(
        ("a%20b c.xlsx", "odd" if i % 2 else "even", str(i), None) for i in range(2, 2502))


def jobs_run(spark, group: str, work) -> int:
    spark.sparkContext.setJobGroup(group, group)
    work()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_jobs_of_a_dated_set_do_not_grow_with_its_files(spark, tmp_path):
    for name, years in (("few", range(2001, 2003)), ("many", range(2001, 2041))):
        (tmp_path / name).mkdir()
        for year in years:
            header, row = ("a,b", f"{year},x") if year % 2 else ("b,a", f"x,{year}")
            (tmp_path / name / f"t_{year}_Q3.csv").write_text(f"{header}\n{row}\n")
        (tmp_path / name / "t_1999_q1.csv").write_text("a,b\nold,x\n")

    def read(name):
        rows = read_dated_files(spark, str(tmp_path / name), "t_yyyy_qq.csv", columns=["b", "a", "c"]).collect()
        assert all(tuple(r) == (f"{r['a']}-3", "x", r["a"], None) for r in rows)
        return len(rows)

    counts = []
    few = jobs_run(spark, "few files", lambda: counts.append(read("few")))
    many = jobs_run(spark, "many files", lambda: counts.append(read("many")))
    # beyond 32 paths Spark lists them in a job of its own
    assert counts == [2, 40] and 0 < few <= many <= few + 2
