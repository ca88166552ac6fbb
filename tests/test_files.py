"""Delimited files and workbooks: round trips, strict parsing, failures."""

import datetime as dt
import io
import tempfile
import zipfile
from decimal import Decimal

import pytest

from cardmart import schemas
from cardmart.sources.workbooks import load_workbooks
from cardmart.streaming.common import drain

# Made-up transaction rows for the test, including awkward values.
ROWS = [
    (1, 10, "Tea", "A", "food", Decimal(5), "accepted", "0000 0001", 111,
     dt.datetime(2022, 10, 1, 9, 0, 0), dt.datetime(2022, 10, 1, 8, 59, 59, 500000)),
    (2, None, " spaced ", "", None, Decimal(-3), None, '"quoted, text', None,
     dt.datetime(2022, 10, 2, 0, 0, 0, 120000), None),
    (2, None, " spaced ", "", None, Decimal(-3), None, '"quoted, text', None,
     dt.datetime(2022, 10, 2, 0, 0, 0, 120000), None),
    (3, 11, "x" * 201, "B", "food", Decimal(7), "refused", "0000 0003", 333,
     dt.datetime(2022, 10, 3, 1, 2, 3), dt.datetime(2022, 10, 3, 1, 2, 3)),
]


def _xlsx(rows):
    """A minimal workbook: first sheet with the given rows, second sheet a note."""
    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'
    sheet_rows = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r))
        + "</row>" for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                   '<sheet name="data" sheetId="1" r:id="rId1"/>'
                   '<sheet name="notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def _files(spark, items):
    return spark.createDataFrame(items, "path string, content binary")


def test_workbook_rows_typed_by_position(spark):
    content = _xlsx([["id", "name", "address", "city", "country", "created_at", "typology",
                      "customer_id"],
                     [1, "Alpha", None, "Lisbon", "PT", 44835.5, "Cafe", "100"],
                     [1, "Alpha", None, "Lisbon", "PT", 44835.5, "Cafe", "100"]])
    files = _files(spark, [("wb/store_1.xlsx", bytearray(content)),
                           ("wb/device_1.xlsx", bytearray(b"not a workbook"))])
    rows = load_workbooks(files, schemas.RAW_STORE, "store_").collect()
    assert len(rows) == 2
    assert rows[0].customer_id == 100 and rows[0].address is None
    assert rows[0].created_at == dt.datetime(2022, 10, 1, 12, 0, 0)
    assert rows[0].source_path == "wb/store_1.xlsx"


def test_unreadable_workbook_names_the_file(spark):
    files = _files(spark, [("wb/device_9.xlsx", bytearray(b"not a workbook"))])
    with pytest.raises(Exception, match="device_9.xlsx"):
        load_workbooks(files, schemas.RAW_DEVICE, "device_").collect()


def test_cell_of_wrong_type_names_the_file(spark):
    content = _xlsx([["id", "type", "store_id"], ["abc", 1, 2]])
    files = _files(spark, [("wb/device_2.xlsx", bytearray(content))])
    with pytest.raises(Exception, match="device_2.xlsx"):
        load_workbooks(files, schemas.RAW_DEVICE, "device_").collect()
