"""Read a folder of spreadsheet workbooks (.xlsx) into text columns.

A workbook cannot be split, so parallelism is one task per file: Spark lists
and reads the files (`binaryFile`), and each task parses its workbooks with
`zipfile` and `expat` inside `mapInPandas`. The named sheet's banner rows
are skipped, the next row is the header, and every later row becomes one
output row of text cells with its file name and spreadsheet row number. A sheet
is unpacked and parsed as it is read, so a task holds the packed file, the
shared texts and a few thousand rows, however long the sheet is.
"""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import IO
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from palletwise.schemas import EXPORT_TEXT_COLUMNS
from palletwise.session import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ROWS_AT_ONCE = 5_000
_BYTES_AT_ONCE = 1 << 16


@lru_cache(maxsize=1 << 15)
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _elements(file, tag: str) -> Iterator[ET.Element]:
    """The elements called `tag` in an XML file, each forgotten once the next is asked for."""
    parents: list[ET.Element] = []
    for event, node in ET.iterparse(file, events=("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == f"{{{_NS['m']}}}{tag}":
            yield node
            parents[-1].remove(node)


def _rows(file: IO[bytes], shared: Sequence[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """The rows of a worksheet's XML, taken from the parser's events, since building elements would take most of the time."""
    row, cell, inline, text, value = (f"{_NS['m']} {tag}" for tag in ("row", "c", "is", "t", "v"))
    found: list[tuple[int, dict[int, str]]] = []
    texts: list[str] = []
    cells: dict[int, str] = {}
    number = position = column = 0
    kind = content = None
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    parser.CharacterDataHandler = texts.append

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal cells, number, position, column, kind, content
        if name == text or name == value:
            texts.clear()
        elif name == cell:
            ref = attributes.get("r")
            column = _column_index(ref.rstrip("0123456789")) if ref else position
            position += 1
            kind, content = attributes.get("t"), None
        elif name == inline and kind == "inlineStr":
            content = ""
        elif name == row:
            cells, number, position = {}, int(attributes["r"]), 0

    def end(name: str) -> None:
        nonlocal content
        if name == text:
            if content is not None:
                content += "".join(texts)
        elif name == cell:
            if content is not None:
                cells[column] = content
        elif name == value:
            if texts and kind != "inlineStr":
                content = "".join(texts)
                if kind == "s":
                    content = shared[int(content)]
                elif kind == "b":
                    content = "TRUE" if content == "1" else "FALSE"
        elif name == row:
            found.append((number, cells))

    parser.StartElementHandler, parser.EndElementHandler = start, end
    while part := file.read(_BYTES_AT_ONCE):
        parser.Parse(part, False)
        yield from found
        found.clear()
    parser.Parse(b"", True)
    yield from found


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    for s in book.iter(f"{{{_NS['m']}}}sheet"):
        if s.get("name") == sheet:
            target = targets[s.get(_REL)].lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: cell text}) for each row of `sheet` that has cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as texts:
                shared = [_text(si) for si in _elements(texts, "si")]
        path = _sheet_path(zf, sheet)
        if path is None:
            raise ValueError(f"no sheet named {sheet!r}")
        with zf.open(path) as rows:
            yield from _rows(rows, shared)


def parse_workbook(content: bytes, name: str, columns: Sequence[str], sheet: str, skip_rows: int) -> Iterator[pd.DataFrame]:
    """Rows after the header of one workbook, a few thousand at a time, as text in the requested `columns`."""
    header: dict[str, int] | None = None
    found: list[tuple] = []
    names = [*columns, "source_file", "sheet_row"]
    try:
        for number, cells in sheet_rows(content, sheet):
            if number <= skip_rows:
                continue
            if header is None:
                header = {text: col for col, text in cells.items()}
                if missing := [c for c in columns if c not in header]:
                    raise ValueError(f"no column {', '.join(missing)} in sheet {sheet!r}")
                continue
            if cells:
                found.append((*[cells.get(header[c]) for c in columns], name, number))
            if len(found) == _ROWS_AT_ONCE:
                yield pd.DataFrame(found, columns=names)
                found = []
    except ValueError as e:
        raise ValueError(f"{name}: {e}") from e
    if found:
        yield pd.DataFrame(found, columns=names)


def read_workbooks(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = EXPORT_TEXT_COLUMNS,
    sheet: str = "Orders",
    skip_rows: int = 2,
    pattern: str = "*.xlsx",
) -> DataFrame:
    """Every data row of the named sheet of every workbook in `folder`, as text columns.

    A workbook without the sheet or one of the columns stops the job with an
    error that names the file.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    cols = list(columns)
    schema = ", ".join(f"`{c}` string" for c in cols) + ", source_file string, sheet_row int"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for rows in parse_workbook(bytes(content), os.path.basename(path), cols, sheet, skip_rows):
                    yield rows.astype({"sheet_row": "int32"})

    return files.mapInPandas(parse, schema)
