"""Parse wide-format XLSX sheets, with one column per year, on the executors.

Workbooks are not splittable, so parsing is parallelized by file. The format itself limits a sheet
to about a million rows.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_SHEET_ROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "reason": pa.string(),
        "sheet": pa.string(),
        "sheet_row": pa.int32(),
        "labels": pa.list_(pa.string()),
        "years": pa.list_(pa.int32()),
        "cells": pa.list_(pa.string()),
    }
)

# Exceptions raised when parsing a truncated, encrypted or otherwise corrupt file.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Cell = str | float


class _WorkbookLayoutError(Exception):
    """Raised when a readable workbook is missing a required sheet or header."""


def read_year_sheets(
    files_df: DataFrame,
    sheets: Sequence[str],
    label_headers: Sequence[str],
    header_row: int,
) -> DataFrame:
    """Parse workbooks (`path`, binary `content`) into one row per non-empty row of `sheets`.

    `labels` holds the text under `label_headers`, `years` the headers stored as whole numbers, and
    `cells` the text under those. An invalid file yields one row with only `path` and `reason` set.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    rows = list(
                        _iter_workbook_rows(
                            content.as_py(), sheets, label_headers, header_row
                        )
                    )
                except _WorkbookLayoutError as exc:
                    rows = [{"reason": str(exc)}]
                except _CORRUPT_WORKBOOK_ERRORS as exc:
                    rows = [{"reason": f"unreadable workbook: {exc!r}"}]
                yield pa.RecordBatch.from_pylist(
                    [{"path": path, **row} for row in rows], _SHEET_ROW_SCHEMA
                )

    return files_df.select("path", "content").mapInArrow(
        parse_workbooks, from_arrow_schema(_SHEET_ROW_SCHEMA)
    )


def _iter_workbook_rows(
    content: bytes, sheets: Sequence[str], label_headers: Sequence[str], header_row: int
) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_parts, shared_strings = _read_sheet_parts_and_strings(archive)
        if missing := [sheet for sheet in sheets if sheet not in sheet_parts]:
            raise _WorkbookLayoutError(f"missing sheets: {', '.join(missing)}")
        for sheet in sheets:
            rows = dict(_iter_sheet_rows(archive, sheet_parts[sheet], shared_strings))
            column_by_header: dict[Cell, int] = {}
            for column, header in sorted(rows.get(header_row, {}).items()):
                column_by_header.setdefault(header, column)
            if missing := [
                label for label in label_headers if label not in column_by_header
            ]:
                raise _WorkbookLayoutError(
                    f"sheet {sheet} lacks headers: {', '.join(missing)}"
                )
            years = [
                int(name)
                for name in column_by_header
                if _is_whole_number(name) and abs(name) < 2**31
            ]
            for row_number, cells in rows.items():
                if row_number > header_row and cells:
                    yield {
                        "sheet": sheet,
                        "sheet_row": row_number,
                        "labels": [
                            _as_text(cells.get(column_by_header[label]))
                            for label in label_headers
                        ],
                        "years": years,
                        "cells": [
                            _as_text(cells.get(column_by_header[year]))
                            for year in years
                        ],
                    }


def _read_sheet_parts_and_strings(
    archive: zipfile.ZipFile,
) -> tuple[dict[str, str], list[str]]:
    """Return a mapping of sheet names to archive members, and the workbook's shared strings."""
    members_by_id, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        members_by_id[relationship.attrib["Id"]] = member
        if (
            relationship.attrib["Type"].endswith("/sharedStrings")
            and member in archive.namelist()
        ):
            shared_strings = [
                _extract_text(item)
                for item in ElementTree.fromstring(archive.read(member))
            ]
    sheet_parts = {
        sheet.attrib["name"]: members_by_id[relationship_id]
        for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
            ".//{*}sheet"
        )
        for attribute, relationship_id in sheet.items()
        if attribute.endswith("}id")
    }
    return sheet_parts, shared_strings


def _iter_sheet_rows(
    archive: zipfile.ZipFile, member: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and non-blank cells. A missing position defaults to previous + 1."""
    row_number = 0
    with archive.open(member) as stream:
        for _, row in ElementTree.iterparse(stream):
            if not row.tag.endswith("}row"):
                continue
            row_number, column, cells = int(row.get("r", row_number + 1)), 0, {}
            for cell in row:
                column_letters = cell.get("r", "").rstrip("0123456789")
                column = (
                    reduce(
                        lambda acc, char: acc * 26 + ord(char) - 64, column_letters, 0
                    )
                    or column + 1
                )
                if (value := _parse_cell_value(cell, shared_strings)) is not None:
                    cells[column] = value
            row.clear()
            yield row_number, cells


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> Cell | None:
    """Return a float for a numeric cell, None for a blank cell, and a string otherwise."""
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v") and child.text:
            if cell_type == "n":
                return float(child.text)
            if cell_type == "b":
                return "FALSE" if child.text == "0" else "TRUE"
            return shared_strings[int(child.text)] if cell_type == "s" else child.text
    return None


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate an element's plain text and rich text runs, skipping phonetic hints."""
    return "".join(
        _extract_text(child) if child.tag.endswith("}r") else child.text or ""
        for child in element
        if child.tag.endswith(("}r", "}t"))
    )


def _is_whole_number(cell: Cell | None) -> bool:
    return isinstance(cell, float) and cell.is_integer()


def _as_text(cell: Cell | None) -> str | None:
    return None if cell is None else str(int(cell) if _is_whole_number(cell) else cell)
