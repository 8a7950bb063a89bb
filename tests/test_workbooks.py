"""Reading a sheet row by row, from small workbooks made up for the tests."""

import io
import tracemalloc
import zipfile
from xml.etree import ElementTree as ET

import pytest

from palletwise.sources.workbooks import parse_workbook, read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str, shared: str = "") -> bytes:
    """An .xlsx file with one sheet, `Orders`, of the given XML rows."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="Orders" sheetId="1" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/one.xml"/></Relationships>')
        zf.writestr("xl/worksheets/one.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
        if shared:
            zf.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
    return out.getvalue()


SMALL = workbook(
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><t>paid</t></is></c></row>'
    '<row r="3"><c r="A3"><v>12.5</v></c><c r="C3" t="b"><v>1</v></c></row><row r="4"/>'
    '<row r="7"><c r="C7" t="s"><v>2</v></c></row>',
    "<si><t>Banner</t></si><si><t>amount</t></si><si><r><t>in </t></r><r><t>part</t></r></si>",
)


def test_every_kind_of_cell(spark, scratch):
    with open(f"{scratch}/a.xlsx", "wb") as f:
        f.write(SMALL)
    rows = read_workbooks(spark, scratch, ["paid", "amount"], skip_rows=1).orderBy("sheet_row").collect()
    assert list(map(tuple, rows)) == [("TRUE", "12.5", "a.xlsx", 3), ("in part", None, "a.xlsx", 7)]


def test_missing_sheet_or_column_names_the_file():
    for columns, sheet in ((["other"], "Orders"), (["paid"], "Stock")):
        with pytest.raises(ValueError, match="a.xlsx: no "):
            list(parse_workbook(SMALL, "a.xlsx", columns, sheet, 1))


def test_memory_stays_level_as_the_sheet_grows():
    def peak(n: int) -> int:
        rows = "".join(f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>amount</t></is></c></row>' for i in range(1, n + 1))
        content = workbook(rows)
        del rows
        tracemalloc.start()
        assert sum(len(part) for part in parse_workbook(content, "a.xlsx", ["amount"], "Orders", 0)) == n - 1
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(60_000) < 1.5 * peak(15_000)


def test_rows_are_read_without_building_elements(monkeypatch):
    # Elements for every cell take most of the time on a long sheet.
    monkeypatch.setattr(ET, "iterparse", None)
    rows = "".join(f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>amount</t></is></c></row>' for i in range(1, 12_002))
    assert [len(part) for part in parse_workbook(workbook(rows), "a.xlsx", ["amount"], "Orders", 0)] == [5_000, 5_000, 2_000]


def test_empty_cells_formulas_and_texts_in_parts():
    rows = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c><c r="B1" t="inlineStr"><is><t>b</t></is></c></row>'
        '<row r="2"><c r="A2"><f>1+1</f><v/></c><c r="B2" t="inlineStr"><is/></c></row>'
        '<row r="3"><c><f>1+1</f><v>2</v></c><c t="inlineStr"><is><r><t>x &amp; </t></r><r><t>y</t></r></is></c></row>'
    )
    found = list(parse_workbook(workbook(rows), "a.xlsx", ["a", "b"], "Orders", 0))[0]
    assert found.values.tolist() == [[None, "", "a.xlsx", 2], ["2", "x & y", "a.xlsx", 3]]
