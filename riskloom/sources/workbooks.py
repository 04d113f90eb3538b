"""Rating workbooks (.xlsx): first sheet, a title on row 1, the header on row 2, data from row 3.

A folder of workbooks is read with the ``binaryFile`` source and decoded in parallel by ``mapInPandas``:
each task opens its workbooks (an .xlsx file is a zip of XML parts) and emits one row per data row.
Columns bind by position, not header text, so header spellings (Year 1, Year_1, Year1) do not matter.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.session import ship_package
from riskloom.sources.tables import SCHEMAS

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
HEADER_ROW = 2
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", NS)
    rid = first.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: cell text}) for every row of the first sheet; empty cells absent."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", NS):
            col = _column_index(_REF.match(c.get("r")).group(1))
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            else:
                v = c.find("m:v", NS)
                if v is None or v.text is None:
                    continue
                text = strings[int(v.text)] if kind == "s" else v.text
            cells[col] = text
        yield int(row.get("r")), cells


def _typed(text: str | None, dtype: T.DataType):
    if text is None:
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(float(text)) if text.strip() else None
    if isinstance(dtype, T.DoubleType):
        return float(text) if text.strip() else None
    return text


def decode_workbooks(schema: T.StructType, header_row: int = HEADER_ROW):
    """A ``mapInPandas`` function from (path, content) batches to typed rows bound by column position."""
    fields = schema.fields

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [[_typed(cells.get(i), f.dataType) for i, f in enumerate(fields)]
                        for number, cells in sheet_rows(bytes(content)) if number > header_row]
                frame = pd.DataFrame(rows, columns=[f.name for f in fields])
                for f in fields:
                    if isinstance(f.dataType, (T.LongType, T.IntegerType)):
                        frame[f.name] = frame[f.name].astype("Int64")
                yield frame
    return decode


def load_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx",
                   schema: T.StructType | None = None) -> DataFrame:
    """Every workbook in ``folder`` decoded in parallel into one table with the declared schema."""
    schema = schema or SCHEMAS["borrower_ratings"]
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    return files.mapInPandas(decode_workbooks(schema), schema)
