"""The workbook decoder on small hand-built files with the odd corners of the format."""

import os
import zipfile

from pyspark.sql import functions as F

from ledgerloom.sources.xlsx import column_index, decode_workbook, intake_workbooks, plain_number, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _book(sheets: dict[str, str], shared: list[str], targets: dict[str, str] | None = None) -> bytes:
    """A minimal workbook; ``sheets`` maps a sheet name to its sheetData XML."""
    import io

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = list(sheets)
        entries = "".join(
            f'<sheet name="{n.replace("&", "&amp;")}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
            for i, n in enumerate(names)
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        targets = targets or {n: f"worksheets/sheet{i + 1}.xml" for i, n in enumerate(names)}
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="{targets[n]}"/>' for i, n in enumerate(names))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for n in names:
            part = targets[n].lstrip("/")
            part = part if part.startswith("xl/") else "xl/" + part
            z.writestr(part, f'<worksheet xmlns="{MAIN}"><sheetData>{sheets[n]}</sheetData></worksheet>')
        items = "".join(s for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AZ", "BA", "XFD")] == [1, 26, 27, 52, 53, 16384]


def test_decodes_cell_kinds_and_positions():
    shared = ["<si><t>Revenue</t></si>", "<si><r><t>Nor</t></r><r><t>th</t></r><rPh sb=\"0\" eb=\"1\"><t>no</t></rPh></si>"]
    pnl = (
        '<row r="4"><c r="A4" t="inlineStr"><is><t>Business Unit</t></is></c><c t="s"><v>0</v></c></row>'
        '<row r="6"><c r="B6" t="s"><v>1</v></c><c r="C6"><v>12.5</v></c>'
        '<c r="D6" t="e"><f>C6/0</f><v>#DIV/0!</v></c><c r="E6"><f>SUM(C6:D6)</f></c>'
        '<c r="F6" t="b"><v>1</v></c><c r="G6" s="3"/><c r="H6" t="str"><f>B6</f><v>North</v></c></row>'
        "<row><c><v>7</v></c></row>"
    )
    content = _book({"P&L": pnl, "Notes": '<row r="1"><c r="A1"><v>1</v></c></row>'}, shared)
    cells = list(decode_workbook(content, ["P&L", "Budget FY"]))
    assert cells == [
        ("P&L", 4, 1, "s", "Business Unit", None),
        ("P&L", 4, 2, "s", "Revenue", None),
        ("P&L", 6, 2, "s", "North", None),
        ("P&L", 6, 3, "n", "12.5", None),
        ("P&L", 6, 4, "e", "#DIV/0!", "C6/0"),
        ("P&L", 6, 5, "n", None, "SUM(C6:D6)"),
        ("P&L", 6, 6, "b", "TRUE", None),
        ("P&L", 6, 8, "s", "North", "B6"),
        ("P&L", 7, 1, "n", "7", None),
    ]


def test_sheet_found_through_relationships_not_file_name():
    content = _book({"Budget FY": '<row r="3"><c r="C3"><v>5</v></c></row>'}, [],
                    targets={"Budget FY": "/xl/worksheets/other.xml"})
    assert list(decode_workbook(content, ["Budget FY"])) == [("Budget FY", 3, 3, "n", "5", None)]


def test_folder_scan_takes_ids_from_file_names(spark, scratch_dir):
    pnl = '<row r="1"><c r="A1"><v>1</v></c></row>'
    with open(os.path.join(scratch_dir, "41.xlsx"), "wb") as f:
        f.write(_book({"P&L": pnl}, []))
    with open(os.path.join(scratch_dir, "7.xlsx"), "wb") as f:
        f.write(_book({"P&L": pnl, "Budget FY": pnl}, []))
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as f:
        f.write("not a workbook")
    cells, rejects = scan_workbooks(spark, scratch_dir, os.path.join(scratch_dir, "out"))
    rows = sorted(tuple(r) for r in cells.collect())
    assert rejects.count() == 0
    assert rows == [
        (7, "Budget FY", 1, 1, "n", "1", None),
        (7, "P&L", 1, 1, "n", "1", None),
        (41, "P&L", 1, 1, "n", "1", None),
    ]


def test_small_files_share_tasks_and_a_large_one_has_its_own(spark, scratch_dir):
    cores = spark.sparkContext.defaultParallelism
    small = _book({"P&L": '<row r="1"><c r="A1"><v>1</v></c></row>'}, [])
    uploads, out = os.path.join(scratch_dir, "uploads"), os.path.join(scratch_dir, "out")
    os.makedirs(uploads)
    for book in range(8 * cores):
        with open(os.path.join(uploads, f"{book}.xlsx"), "wb") as f:
            f.write(small)
    with open(os.path.join(uploads, "1000000.xlsx"), "wb") as f:
        f.write(small)
    with zipfile.ZipFile(os.path.join(uploads, "1000000.xlsx"), "a") as z:
        z.writestr("xl/media/picture.bin", bytes(5_000_000))
    cells, _ = scan_workbooks(spark, uploads, out)
    books = [set(row[0]) for row in cells.groupBy(F.input_file_name()).agg(F.collect_set("workbook_id")).select(
        "collect_set(workbook_id)").collect()]
    assert sum(map(len, books)) == 8 * cores + 1
    assert len(books) <= 4 * cores
    assert {1000000} in books


def test_strict_namespace_and_workbook_found_through_package_relationships():
    import io

    strict = "http://purl.oclc.org/ooxml/spreadsheetml/main"
    strict_rel = "http://purl.oclc.org/ooxml/officeDocument/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                                  f'Type="{strict_rel}/officeDocument" Target="book/main.xml"/></Relationships>')
        z.writestr("book/main.xml", f'<workbook xmlns="{strict}" xmlns:r="{strict_rel}"><sheets>'
                                    '<sheet name="P&amp;L" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("book/_rels/main.xml.rels", f'<Relationships xmlns="{PKG}">'
                                               f'<Relationship Id="rId7" Type="{strict_rel}/worksheet" Target="s/one.xml"/>'
                                               f'<Relationship Id="rId8" Type="{strict_rel}/sharedStrings" Target="strings.xml"/>'
                                               "</Relationships>")
        z.writestr("book/s/one.xml", f'<worksheet xmlns="{strict}"><sheetData><row r="2">'
                                     '<c r="B2" t="s"><v>0</v></c><c r="C2"><v>3.5</v></c></row></sheetData></worksheet>')
        z.writestr("book/strings.xml", f'<sst xmlns="{strict}"><si><t>Revenue</t></si></sst>')
    assert list(decode_workbook(buf.getvalue(), ["P&L"])) == [
        ("P&L", 2, 2, "s", "Revenue", None),
        ("P&L", 2, 3, "n", "3.5", None),
    ]


def test_unreadable_and_misnamed_files_are_listed_and_the_others_load(spark, scratch_dir):
    good = _book({"P&L": '<row r="1"><c r="A1"><v>1E3</v></c></row>'}, [])
    broken_sheet = _book({"P&L": '<row r="1"><c r="A1"><v>1</v></c></row><row'}, [])
    # Damaged and misnamed files made up for this test.
    files = {"1.xlsx": good, "2.xlsx": b"not an archive", "3.xlsx": broken_sheet,
             "march report.xlsx": good, "5.XLSX": good, "6.xlsx": good[: len(good) // 2]}
    for name, content in files.items():
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(content)
    out = os.path.join(scratch_dir, "out")
    cells, rejects = scan_workbooks(spark, scratch_dir, out)
    assert [tuple(r) for r in cells.collect()] == [(1, "P&L", 1, 1, "n", "1000", None)]
    found = {os.path.basename(r["path"]).replace("%20", " "): r["workbook_id"] for r in rejects.collect()}
    assert found == {"2.xlsx": 2, "3.xlsx": 3, "6.xlsx": 6, "march report.xlsx": None, "5.XLSX": None}


def test_numbers_in_shortest_decimal_form():
    given = ["1E3", "0.10000000000000001", "12.50", "-7", "1e-7", "2024-01-31", None, "1e999"]
    assert [plain_number(x) for x in given] == ["1000", "0.1", "12.5", "-7", "0.0000001", "2024-01-31", None, "1e999"]


def test_intake_accounts_for_every_file(spark, scratch_dir):
    good = _book({"P&L": '<row r="1"><c r="A1"><v>1</v></c><c r="B1"><v>2</v></c></row>'}, [])
    # Damaged and misnamed files made up for this test.
    files = {"1.xlsx": good, "2.xlsx": good[: len(good) // 2], "3.xlsx": b"", "copy of 4.xlsx": good, "5.xlsx": _book({"Notes": ""}, []),
             "readme.txt": b"", "\u00e4 %20.xlsx": good}
    uploads, out = os.path.join(scratch_dir, "uploads"), os.path.join(scratch_dir, "out")
    os.makedirs(uploads)
    for name, content in files.items():
        with open(os.path.join(uploads, name), "wb") as f:
            f.write(content)
    rows = {tuple(row) for row in intake_workbooks(spark, uploads, out).collect()}
    assert rows == {
        ("1.xlsx", 1, "read", None, 2), ("2.xlsx", 2, "rejected", "unreadable", 0), ("3.xlsx", 3, "rejected", "unreadable", 0),
        ("copy of 4.xlsx", None, "rejected", "bad_name", 0), ("5.xlsx", 5, "read", None, 0),
        ("readme.txt", None, "rejected", "bad_name", 0), ("\u00e4 %20.xlsx", None, "rejected", "bad_name", 0)}
    assert spark.read.parquet(os.path.join(out, "cells")).count() == 2
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == 5
