"""Landing CSV parsing on hand-written files: header binding by name, quoting, null tokens,
skipped lines and every reject reason."""

from __future__ import annotations

import pytest

from conftest import data_dir
from shelfcast.plans import ingest as IN
from shelfcast.sources.csv_landing import parse_lines

HEADER = ("Item_Identifier,Item_Weight,Item_Fat_Content,Item_Visibility,Item_Type,Item_MRP,"
          "Outlet_Identifier,Outlet_Establishment_Year,Outlet_Size,Outlet_Location_Type,"
          "Outlet_Type,Item_Outlet_Sales")
# The same columns in another order, as a second file may have them.
SHUFFLED = ("Outlet_Identifier,Item_Identifier,Item_Outlet_Sales,Item_MRP,Item_Type,"
            "Item_Visibility,Item_Fat_Content,Item_Weight,Outlet_Establishment_Year,"
            "Outlet_Size,Outlet_Location_Type,Outlet_Type")

# Made-up landing lines: (file, line number, text).
LINES = [
    ("landing/labelled/2025-01/a.csv", 1, "﻿" + HEADER),
    ("landing/labelled/2025-01/a.csv", 2,
     "FDA15,9.3,Low Fat,0.016,Dairy,249.81,OUT049,1999,Medium,Tier 1,Supermarket Type1,3735.14"),
    ("landing/labelled/2025-01/a.csv", 3,
     'FDB01,,Regular,0.0,"Fruits, ""fresh"" and more",48.2,OUT018,2009,NA,Tier 3,'
     'Supermarket Type2,443.42\r'),
    ("landing/labelled/2025-01/a.csv", 4, ""),
    ("landing/labelled/2025-01/a.csv", 5, HEADER),
    ("landing/labelled/2025-01/a.csv", 6, "FDC02,1.0,LF,0.1,Snack Foods,50.0,OUT010"),
    ("landing/labelled/2025-01/a.csv", 7,
     "FDD03,heavy,LF,0.1,Snack Foods,50.0,OUT010,1998,,Tier 3,Grocery Store,12.0"),
    ("landing/labelled/2025-01/a.csv", 8,
     "FDE04,5.5,LF,0.1,Snack Foods,50.0,OUT010,19x8,,Tier 3,Grocery Store,12.0"),
    ("landing/unlabelled/2025-02/b.csv", 1, SHUFFLED),
    ("landing/unlabelled/2025-02/b.csv", 2,
     "OUT027,NCF11,null,120.5,Household,.05,reg,-1.5e0,1985,High,Tier 3,Supermarket Type3"),
    ("landing/unlabelled/2025-02/b.csv", 3,
     "OUT027,NCF12,,120.5,Household,0.05,reg,7,1985,High,Tier 3,Supermarket Type3"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(
        [(i + 1, f, n, t) for i, (f, n, t) in enumerate(LINES)],
        "line_id bigint, file_name string, line_no int, line string")
    return {r["line_no"] + (100 if "unlabelled" in r["file_name"] else 0): r
            for r in parse_lines(df).collect()}


def test_quoted_fields_and_null_tokens(parsed):
    r = parsed[3]
    assert r["status"] == "accepted" and r["kind"] == "labelled"
    assert r["Item_Type"] == 'Fruits, "fresh" and more'
    assert r["Item_Weight"] is None and r["Outlet_Size"] is None
    assert r["Item_Outlet_Sales"] == pytest.approx(443.42)
    first = parsed[2]
    assert first["Item_Identifier"] == "FDA15" and first["Outlet_Establishment_Year"] == 1999


def test_blank_and_repeated_header_lines_are_skipped(parsed):
    assert parsed[4]["status"] == "skipped" and parsed[5]["status"] == "skipped"


def test_reject_reasons(parsed):
    assert (parsed[6]["status"], parsed[6]["reason"]) == ("rejected", "field_count")
    assert (parsed[7]["status"], parsed[7]["reason"]) == ("rejected", "bad_number")
    assert (parsed[8]["status"], parsed[8]["reason"]) == ("rejected", "bad_number")
    assert parsed[102]["status"] == "rejected"  # "-1.5e0" is not a plain decimal


def test_fields_bind_by_header_name(parsed):
    r = parsed[103]
    assert r["status"] == "accepted" and r["kind"] == "unlabelled"
    assert r["Item_Identifier"] == "NCF12" and r["Outlet_Identifier"] == "OUT027"
    assert r["Item_MRP"] == pytest.approx(120.5) and r["Item_Weight"] == pytest.approx(7.0)
    assert r["Item_Outlet_Sales"] is None and r["Item_Fat_Content"] == "reg"


def test_every_stored_line_is_accounted_for(spark):
    base = data_dir("sf0.001")
    lines = spark.read.parquet(f"{base}/sales_csv_lines.parquet")
    parsed = IN.parsed_landing_lines(spark, base)
    headers = lines.where("line_no = 1").count()
    assert parsed.count() + headers == lines.count()
    assert IN.ingest_sales_csv(spark, base).count() + IN.ingest_csv_rejects(spark, base).count() \
        == parsed.where("status != 'skipped'").count()
