"""Delivered files, made up for the tests, with the faults that each job copes with."""

import json

import pytest

from tidewater.plans import deliveries
from tidewater.sources.files import append_csv
from tidewater.sources.warehouse import replace_table_as, unique_name


def test_company_list_keeps_every_good_record(spark, tmp_path):
    head = "Company,Valuation,Date_Joined,Industry,Year_Founded,Select_Investors\n"
    (tmp_path / "list.csv").write_text(head + '"A, ""B""\nC"," $1B ","2010-01-01","x",1999,"p, q"\n"short","",,"y"\n"one"\n'
                                       '"long","$2B","2008-01-01","x",2000,"a,b,c","see notes"\n"empty surplus","$2B","2009","x",2000,"a",\n'
                                       '"six, with, commas","$3B","2011","z",2001,\n')
    got = sorted(map(tuple, deliveries.import_companies(spark, str(tmp_path / "list.csv")).collect()))
    assert got == [('A, "B"\nC', " $1B ", "2010-01-01", "x", 1999, "p, q"), ("one", None, None, None, None, None),
                   ("short", "", None, "y", None, None), ("six, with, commas", "$3B", "2011", "z", 2001, None)]


def test_append_widens_adds_and_sets_misfits_aside(spark, tmp_path):
    name = unique_name("t")
    old = spark.createDataFrame([(1, "007", 5, 1.5), (2, None, None, None)], "id bigint, code string, n int, x double")
    replace_table_as(spark, name, old, str(tmp_path / "t"))
    (tmp_path / "new.csv").write_text('X,id,n,extra,code\n2.5,3,2.5,2024-01-01, 08 \nunknown,4,1,2024-01-02,9\n,5,,,""\n')
    bad = append_csv(spark, name, str(tmp_path / "new.csv"))
    rows = sorted(spark.table(name).collect())
    assert [tuple(r)[:4] for r in rows] == [(1, "007", 5.0, 1.5), (2, None, None, None), (3, " 08 ", 2.5, 2.5), (5, "", None, None)]
    assert [str(r.extra) for r in rows] == ["None", "None", "2024-01-01", "None"]
    assert [(r.id, r.x) for r in bad.collect()] == [("4", "unknown")]


def test_a_managed_table_is_never_redefined(spark, tmp_path):
    name = unique_name("managed")
    spark.createDataFrame([(1,)], "id int").write.saveAsTable(name)
    (tmp_path / "new.csv").write_text("id,more\n2,3\n")
    with pytest.raises(ValueError):
        append_csv(spark, name, str(tmp_path / "new.csv"))
    assert spark.table(name).count() == 1


def test_session_documents_with_differing_fields(spark, tmp_path):
    whole = {"fullVisitorId": "v", "visitId": 7, "totals": {"hits": 2}, "hits": [{"hitNumber": 1, "page": {"pageTitle": ' "é"\n '}, "product": []}, None]}
    docs = [whole, whole | {"campaign": {"name": "spring", "cost": 12}}, whole | {"campaign": "spring"}, {"hits": [], "visitId": "no number"}]
    lines = [json.dumps(d) for d in docs] + [json.dumps(whole)[:-1], "", "3", "null"]
    (tmp_path / "docs.json").write_text("\n".join(lines) + "\n")
    got = deliveries.load_session_documents(spark, str(tmp_path / "docs.json"), unique_name("s")).collect()
    assert sorted(str(r.campaign_name) for r in got) == ["None", "None", "spring", "spring"]
    full = [r for r in got if r.visitId == 7]
    assert len(full) == 3 and all(r.hits[0].page.pageTitle == ' "é"\n ' and r.hits[0].product == [] and r.hits[1] is None for r in full)
    assert [r.hits for r in got if r.visitId is None] == [[]] and full[0].totals.hits == 2 and full[0].device is None
