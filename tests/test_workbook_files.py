"""Workbook files: the decoder on hand-written OOXML, broken files, and a full round trip."""

import io
import zipfile

import pytest
from formwright.sources.files import DecodedFiles
from formwright.sources.ooxml import decode

FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def hand_written_workbook() -> bytes:
    """A workbook written part by part, independent of the library's writer (contents made up)."""
    parts = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "_rels/.rels": f'<Relationships xmlns="{PKG}"><Relationship Id="r1" Type="{REL}/officeDocument" '
                       'Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                           '<sheet name="Stale" sheetId="7" state="hidden" r:id="a"/>'
                           '<sheet name="Data &amp; more" sheetId="3" r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}">'
                                      f'<Relationship Id="a" Type="{REL}/worksheet" Target="worksheets/s1.xml"/>'
                                      f'<Relationship Id="b" Type="{REL}/worksheet" Target="/xl/worksheets/s2.xml"/>'
                                      f'<Relationship Id="c" Type="{REL}/sharedStrings" Target="strings.xml"/>'
                                      f'<Relationship Id="d" Type="{REL}/styles" Target="styles.xml"/>'
                                      '</Relationships>',
        "xl/strings.xml": f'<sst xmlns="{MAIN}"><si><t xml:space="preserve"> plain </t></si>'
                          '<si><r><t>rich </t></r><r><rPr><b/></rPr><t>text</t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><fills count="5">'
                         '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
                         '<fill><patternFill patternType="solid"><fgColor rgb="ffffff00"/></patternFill></fill>'
                         '<fill><patternFill patternType="solid"><fgColor theme="5" tint="0.4"/></patternFill></fill>'
                         '<fill><patternFill patternType="darkGrid"><fgColor rgb="FF000000"/></patternFill></fill>'
                         '</fills><cellXfs count="5"><xf fillId="0"/><xf fillId="2"/><xf fillId="3"/>'
                         '<xf fillId="1"/><xf fillId="4"/></cellXfs></styleSheet>',
        "xl/worksheets/s1.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c>'
                                '</row></sheetData></worksheet>',
        "xl/worksheets/s2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>'
                                '<row r="2"><c r="B2" t="s" s="1"><v>0</v></c><c r="C2" t="s"><v>1</v></c>'
                                '<c r="D2"><v>3.0</v></c><c r="E2"><v>2.50</v></c><c r="F2" t="b"><v>1</v></c></row>'
                                '<row r="3"><c r="A3" t="e"><v>#N/A</v></c><c r="B3"><f>SUM(D2:E2)</f><v>5.5</v></c>'
                                '<c r="C3" t="str"><f>"a"&amp;"b"</f><v>ab</v></c>'
                                '<c r="D3" t="inlineStr"><is><t>inline</t></is></c><c r="E3" s="2"/>'
                                '<c r="F3" s="3"/><c r="G3" s="4"/><c s="1"><v>7</v></c></row>'
                                '<row><c r="AB4"><v>1E-3</v></c></row>'
                                '</sheetData><mergeCells count="2"><mergeCell ref="B2:C2"/><mergeCell ref="A5:A7"/>'
                                '</mergeCells></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def _files(spark, entries):
    import datetime

    t = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(p, t, len(c), c) for p, c in entries], FILES_SCHEMA)


def test_decoder_reads_hand_written_workbook(spark):
    d = DecodedFiles(_files(spark, [("up/hand.xlsx", hand_written_workbook())]))
    sheets = sorted(tuple(r) for r in d.sheets.collect())
    assert sheets == [("up/hand.xlsx", "hand.xlsx", 1, "Stale", False), ("up/hand.xlsx", "hand.xlsx", 2, "Data & more", True)]
    cells = {(r.sheet_no, r.row_no, r.col_no): (r.value, r.fill) for r in d.cells.collect()}
    assert cells[(1, 1, 1)] == (" plain ", None)
    assert cells[(2, 2, 2)] == (" plain ", "FFFFFF00")
    assert cells[(2, 2, 3)] == ("rich text", None)
    assert cells[(2, 2, 4)] == ("3", None)
    assert cells[(2, 2, 5)] == ("2.5", None)
    assert cells[(2, 2, 6)] == ("TRUE", None)
    assert cells[(2, 3, 1)] == ("#N/A", None)
    assert cells[(2, 3, 2)] == ("5.5", None)
    assert cells[(2, 3, 3)] == ("ab", None)
    assert cells[(2, 3, 4)] == ("inline", None)
    assert cells[(2, 3, 5)] == (None, "5")
    assert (2, 3, 6) not in cells and (2, 3, 7) not in cells
    assert cells[(2, 3, 8)] == ("7", "FFFFFF00")
    assert cells[(2, 4, 28)] == ("0.001", None)
    merges = sorted(tuple(r)[1:] for r in d.merges.collect())
    assert merges == [(2, 1, 2, 2, 2, 3), (2, 2, 5, 7, 1, 1)]


def test_broken_files_are_rejected(spark):
    # Broken uploads made up for the test: a lock file, an empty file, a cut archive, CSV text.
    good = hand_written_workbook()
    truncated = good[: len(good) // 2]
    entries = [("up/~$lock.xlsx", b"\x00\x01junk"), ("up/empty.xlsx", b""), ("up/cut.xlsx", truncated),
               ("up/text.xlsx", b"a,b\n1,2\n"), ("up/good.xlsx", good)]
    d = DecodedFiles(_files(spark, entries))
    registry = spark.createDataFrame([("up/good.xlsx",)], "workbook_id string")
    inv = {r.path: (r.kind, r.n_sheets, r.n_hidden_sheets, r.registered) for r in d.inventory(registry).collect()}
    assert inv == {
        "up/~$lock.xlsx": ("lock_file", None, None, False),
        "up/empty.xlsx": ("empty", None, None, False),
        "up/cut.xlsx": ("corrupt", None, None, False),
        "up/text.xlsx": ("corrupt", None, None, False),
        "up/good.xlsx": ("workbook", 2, 1, True),
    }
    assert {r.workbook_id for r in d.rejects.collect()} == {p for p, _ in entries[:4]}
    assert d.cells.filter("workbook_id != 'up/good.xlsx'").count() == 0


def _grid_rows(rows):
    width = max(max(ord(c) - 64 for c in cols) for cols in rows.values())
    out = []
    for r in range(1, max(rows) + 1):
        cols = rows.get(r, {})
        out.append([cols.get(chr(64 + j)) for j in range(1, width + 1)])
    return out


@pytest.mark.parametrize("value,expected", [("1001", "1001"), ("1001.0", "1001"), ("0.30000000000000004",
                                                                                        "0.30000000000000004")])
def test_number_text(value, expected):
    from formwright.sources.ooxml import number_text

    assert number_text(value) == expected
