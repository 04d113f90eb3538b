"""Loaders on small files the tests write: malformed CSV lines, a titled sheet, and a workbook."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from riskloom.sources import csv_folder, stress_sheet, workbooks
from riskloom.sources.tables import SCHEMAS


def test_csv_folder_skips_long_and_pads_short_rows(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up payer rows for the test: one too many fields on line 3, one missing two fields on line 4.
    with open(os.path.join(folder, "payers.csv"), "w", encoding="utf-8") as fh:
        fh.write('Id,NAME,OWNERSHIP,REVENUE\n"p1","Alpha, Inc.","private","10.5"\n"p2","Beta","","7"\n'
                 '"p3","Gamma","x","1","extra"\n"p4","Delta"\n"p5"," Spaced ","","2e3"\n')
    with open(os.path.join(folder, "other.csv"), "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,x\n2,y\n")
    tables = csv_folder.load_csv_folder(spark, folder)
    assert sorted(tables) == ["other", "payers"]
    rows = {r["Id"]: r for r in tables["payers"].collect()}
    assert sorted(rows) == ["p1", "p2", "p4", "p5"]
    assert rows["p1"]["NAME"] == "Alpha, Inc." and rows["p1"]["REVENUE"] == 10.5
    assert rows["p2"]["OWNERSHIP"] is None and rows["p4"]["REVENUE"] is None and rows["p4"]["NAME"] == "Delta"
    assert rows["p5"]["NAME"] == " Spaced " and rows["p5"]["REVENUE"] == 2000.0
    assert dict(tables["other"].dtypes) == {"a": "int", "b": "string"}
    report = {r["table_name"]: (r["row_count"], r["column_count"]) for r in csv_folder.csv_load_report(tables).collect()}
    assert report == {"payers": (4, 4), "other": (2, 2)}


def test_sheet_after_title_lines(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sheet-"), "sheet.csv")
    cols = [f.name for f in SCHEMAS["stress_scenarios"].fields]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Scenario sheet\n\n   \nprepared for testing\n\n" + ",".join(cols) + "\n")
        fh.write("1,11," + ",".join(["1.5"] * 10) + ",AA,A,BBB,BB,B,C,D,D\n")
        fh.write("2,," + ",".join([""] + ["2.0"] * 9) + ",AAA,AA,A,BBB,BB,B,C,D\n")
    got = stress_sheet.stress_sheet_csv_load(spark, path).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == [1, 2]
    assert got[0]["group_no"] == 11 and got[0]["year_10"] == 1.5 and got[0]["aaa"] == "AA"
    assert got[1]["group_no"] is None and got[1]["year_1"] is None and got[1]["d"] == "D"


def _tiny_workbook(rows: list[list]) -> bytes:
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>'
        return f'<c r="{ref}"><v>{v!r}</v></c>'
    strings = sorted({v for r in rows for v in r if isinstance(v, str)})
    cols = [chr(65 + i) for i in range(26)] + ["A" + chr(65 + i) for i in range(26)]
    body = "".join(f'<row r="{i + 1}">' + "".join(cell(f"{cols[j]}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
                   for i, r in enumerate(rows))
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   f'2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {rel}><Relationship Id="rId7" '
                   f'Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/worksheets/data.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


def test_workbook_binds_columns_by_position(spark):
    folder = tempfile.mkdtemp(prefix="book-")
    n = len(SCHEMAS["borrower_ratings"].fields)
    header = ["Loan"] + [f"Year{i % 10 + 1}" for i in range(n - 1)]
    # Made-up borrower rows for the test; the second leaves years 2..10 empty.
    full = [7] + [3] * 10 + ["A"] * 10 + [1.25] * 10 + [45.5] * 10 + [100.0] * 10
    sparse = [8, 5] + [None] * 9 + ["BB"] + [None] * 9 + [2.0] + [None] * 9 + [30.0] + [None] * 9 + [9.5] + [None] * 9
    with open(os.path.join(folder, "book.xlsx"), "wb") as fh:
        fh.write(_tiny_workbook([["Ratings workbook"], header, full, sparse]))
    got = {r["borrower_number"]: r for r in workbooks.load_workbooks(spark, folder).collect()}
    assert sorted(got) == [7, 8]
    assert got[7]["rating_code_10"] == 3 and got[7]["rating_10"] == "A" and got[7]["ead_10"] == 100.0
    assert got[8]["rating_code_1"] == 5 and got[8]["rating_code_2"] is None and got[8]["lgd_pct_1"] == 30.0
    assert got[8]["ead_1"] == 9.5 and got[8]["ead_10"] is None
