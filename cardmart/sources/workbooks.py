"""Spreadsheet (.xlsx) exports loaded into raw tables.

Files are rows of a DataFrame of (path, content), as Spark's ``binaryFile``
source reads them, so the files are spread over the cluster.  A file cannot
be split, so each is read whole by one task: the helper below opens the
archive, finds the first sheet and emits every cell's text and kind.  Typing
by column position, and failing on a cell that cannot take its type, is done
afterwards by Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CELL_REF = re.compile(r"([A-Z]+)")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _text_of(elem) -> str:
    """Concatenated text runs of a string item, leaving out phonetic runs."""
    parts = []
    for child in elem:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            parts.extend(t.text or "" for t in child if _local(t.tag) == "t")
    return "".join(parts)


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    letters = _CELL_REF.match(ref)
    if not letters:
        return fallback
    n = 0
    for ch in letters.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheets = [e for e in book.iter() if _local(e.tag) == "sheet"]
    if not sheets:
        raise ValueError("workbook has no sheet")
    rel_id = sheets[0].get(f"{{{_REL_NS}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else \
                posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet has no part")


def read_sheet_cells(content: bytes, width: int) -> list[list[tuple[str | None, str | None]]]:
    """Rows of the first sheet, header included, as (text, kind) per column.

    kind is 'n' for numbers (and booleans), 's' for text, None for a missing
    cell.  Columns beyond ``width`` are ignored.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root if _local(si.tag) == "si"]
    rows = []
    with zf.open(_first_sheet_path(zf)) as sheet:
        for _, elem in ElementTree.iterparse(sheet):
            if _local(elem.tag) != "row":
                continue
            cells: list[tuple[str | None, str | None]] = [(None, None)] * width
            for pos, c in enumerate(x for x in elem if _local(x.tag) == "c"):
                idx = _column_index(c.get("r"), pos)
                if idx >= width:
                    continue
                kind = c.get("t", "n")
                value = next((x.text for x in c if _local(x.tag) == "v"), None)
                if kind == "s":
                    text, k = (shared[int(value)], "s") if value is not None else (None, None)
                elif kind == "inlineStr":
                    inline = next((x for x in c if _local(x.tag) == "is"), None)
                    text, k = (_text_of(inline), "s") if inline is not None else (None, None)
                elif kind in ("str", "e"):
                    text, k = value, "s"
                else:
                    text, k = value, "n"
                if text is not None and text != "":
                    cells[idx] = (text, k)
            rows.append(cells)
            elem.clear()
    return rows


def _cell_schema(width: int) -> T.StructType:
    fields = [T.StructField("source_path", T.StringType()), T.StructField("row_no", T.LongType())]
    for i in range(width):
        fields += [T.StructField(f"v{i}", T.StringType()), T.StructField(f"k{i}", T.StringType())]
    return T.StructType(fields)


def _cells_of_files(width: int):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = read_sheet_cells(bytes(content), width)
                except Exception as exc:
                    raise ValueError(f"unreadable workbook {path}: {exc}") from exc
                for row_no, cells in enumerate(rows[1:], start=2):
                    rec = {"source_path": path, "row_no": row_no}
                    for i, (text, kind) in enumerate(cells):
                        rec[f"v{i}"], rec[f"k{i}"] = text, kind
                    out.append(rec)
            yield pd.DataFrame(out, columns=_cell_schema(width).fieldNames())
    return parse


def _fail(path: Column, row: Column, name: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit("cannot load workbook "), path, F.lit(": row "),
                                  row.cast("string"), F.lit(f", column {name}, value "),
                                  F.coalesce(value, F.lit(""))))


def _typed(field: T.StructField, v: Column, k: Column, path: Column, row: Column) -> Column:
    missing = k.isNull()
    integer_text = v.rlike(r"^\s*[+-]?[0-9]+\s*$")
    number = v.try_cast(T.DecimalType(38, 12))
    whole = number.isNotNull() & (number == F.floor(number))
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        return F.when(~missing, v)
    if isinstance(dtype, T.LongType):
        ok = F.when(k == "n", whole).otherwise(integer_text)
        value = F.when(k == "n", number).otherwise(F.trim(v).try_cast(T.DecimalType(38, 0)))
        return (F.when(missing, F.lit(None).cast("long"))
                .when(ok & value.try_cast(T.LongType()).isNotNull(), value.cast("long"))
                .otherwise(_fail(path, row, field.name, v)))
    if isinstance(dtype, T.DecimalType):
        value = F.when(k == "n", F.round(number, 0)).otherwise(
            F.when(integer_text, F.trim(v).try_cast(T.DecimalType(38, 0))))
        return (F.when(missing, F.lit(None).cast(dtype))
                .when(value.isNotNull(), value.cast(dtype))
                .otherwise(_fail(path, row, field.name, v)))
    if isinstance(dtype, T.TimestampNTZType):
        serial = F.when(k == "n", number).otherwise(
            F.when(integer_text, F.trim(v).try_cast(T.DecimalType(38, 12))))
        seconds = F.round(serial * 86400, 0).cast("long")
        day = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(seconds / 86400).cast("int"))
        rest = F.pmod(seconds, F.lit(86400))
        stamp = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                     (rest / 3600).cast("int"), (F.pmod(rest, 3600) / 60).cast("int"),
                                     F.pmod(rest, 60).cast("decimal(8,6)"))
        return (F.when(missing, F.lit(None).cast("timestamp_ntz"))
                .when(serial.isNotNull(), stamp)
                .otherwise(_fail(path, row, field.name, v)))
    raise TypeError(f"unsupported column type {dtype}")


#: Workbooks that one task parses on average.
FILES_PER_TASK = 2


def load_workbooks(files: DataFrame, schema: T.StructType, name_prefix: str) -> DataFrame:
    """Rows of the first sheet of every file whose name starts with
    ``name_prefix``, typed by column position, with ``source_path``.

    ``files`` has ``path`` and ``content`` columns.  The first sheet row is
    the header and is skipped; repeated rows are kept; an empty cell is NULL.
    An unreadable file, or a cell that cannot take its column's type, fails
    the job with the file named.
    """
    width = len(schema.fields)
    chosen = (files.where(F.regexp_extract("path", r"[^/]*$", 0).startswith(name_prefix))
              .select("path", "content"))
    # A table of many small files may arrive in one split; parsing is the costly part.
    chosen = chosen.repartition(max(1, -(-chosen.select("path").count() // FILES_PER_TASK)))
    cells = chosen.mapInPandas(_cells_of_files(width), _cell_schema(width))
    path, row = F.col("source_path"), F.col("row_no")
    return cells.select(
        *[_typed(f, F.col(f"v{i}"), F.col(f"k{i}"), path, row).alias(f.name)
          for i, f in enumerate(schema.fields)],
        "source_path")


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """All .xlsx files under a folder as (path, modificationTime, length, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder))
