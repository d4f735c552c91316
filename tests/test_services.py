"""Pages of made-up services, and report requests."""

import json

import pytest

from opencatalog.sources.fetch import fetch_requests
from opencatalog.sources.pages import read_feature_pages, read_record_pages


def pages(folder, *answers: dict) -> str:
    for i, answer in enumerate(answers):
        (folder / f"page-{i}.json").write_text(json.dumps(answer))
    return str(folder)


def features(*numbers: int) -> list[dict]:
    return [{"properties": {"n": n, "tags": ["a", n]}, "geometry": None} for n in numbers]


def test_feature_pages_need_their_last_page(spark, tmp_path):
    path = pages(tmp_path, {"features": features(1, 2), "exceededTransferLimit": True},
                 {"features": features(3), "properties": {"exceededTransferLimit": True}})
    with pytest.raises(ValueError, match="last page"):
        read_feature_pages(spark, path, {"n": "int"})
    (tmp_path / "page-2.json").write_text(json.dumps({"features": features(4)}))
    rows = read_feature_pages(spark, path, {"n": "int", "tags": "string"}).collect()
    assert sorted(map(tuple, rows)) == [(n, f'["a",{n}]', None) for n in (1, 2, 3, 4)]


def test_record_pages_must_be_complete(spark, tmp_path):
    for name, answers in (("offset", [{"records": [{"a": 1}], "total": 3}, {"records": [{"a": 2}], "total": 3}]),
                          ("token", [{"records": [{"a": 1}], "next": "x"}, {"records": [{"a": 2}], "next": "y"}])):
        (tmp_path / name).mkdir()
        path = pages(tmp_path / name, *answers)
        with pytest.raises(ValueError, match="missing"):
            read_record_pages(spark, path, {"a": "int"})
        (tmp_path / name / "page-9.json").write_text(json.dumps({"records": [{"a": None}]}))
        assert sorted(str(r["a"]) for r in read_record_pages(spark, path, {"a": "int"}).collect()) == ["1", "2", "None"]


def test_a_failing_request_leaves_the_others(spark):
    def fetch(request):
        if request["site"] == 2:
            raise ConnectionError("no answer")
        return [{"total": request["site"] * 10}]

    requests = spark.createDataFrame([(1,), (2,), (3,)], "site int")
    rows = {r["site"]: (r["total"], r["error"]) for r in fetch_requests(requests, fetch, "total int").collect()}
    assert rows == {1: (10, None), 2: (None, "ConnectionError: no answer"), 3: (30, None)}
