"""Helpers for building test inputs. All values, including the malformed ones, are synthetic."""

import csv
import io
import random
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

_NUMBERS = [
    None,
    "",
    " ",
    "-",
    "NaN",
    "Infinity",
    "1d",
    "1,234",
    "12,34",
    "1e999",
    "0x10",
    "0",
]
_NUMBERS += ["-40", "+70", "250.", ".5", "4.10E+02", f"{NBSP}300\t", "120\n", "१२"]
_LABELS = [None, "", " ", f"{WIDE_SPACE}north{NBSP}", "NORTH", "all", 'A "B", C\r\nD']
_SUBZONES = [
    None,
    "",
    "Subzone 12",
    f"Subzone{NBSP}7 ",
    "Subzone 7a",
    "Total",
    " Total",
]
_POPULATION_EDGE_CASES = {
    "planning_area": [None, "", " Elsewhere"],
    "subzone": _SUBZONES,
    "age": [None, "2.7", " 3 ", "1e0", "-0.5", "Total"],
    "sex": [None, "TOTAL", f"Total{NBSP}", "Males"],
}

# Edge-case values injected into a small fraction of cells, by table and column.
EDGE_CASE_VALUES = {
    "resales": {
        "month": [None, "2017-3", "2015-12"],
        "town": _LABELS,
        "flat_type": _LABELS,
        **dict.fromkeys(
            ["resale_price", "floor_area_sqm", "lease_commence_date"], _NUMBERS
        ),
    },
    "agent_records": {
        "salesperson_reg_num": [None, "", " ", "-", "NA"],
        "transaction_date": [
            None,
            "",
            "SEPT-2017",
            "JAN-17",
            "XYZ-2019",
            f" feb-2018{NBSP}",
        ],
        "property_type": [None, "hdb", "HDB ", ""],
        "transaction_type": [None, "Resale", " RESALE"],
        "town": _LABELS,
    },
    "auctions": {
        "market": [' Port, "Old"\n', ""],
        "month": ["2019-7", "2014-11"],
        "bidding_no": ["2.0", " 1", "10"],
        "vehicle_class": [None, "Category A ", "CATEGORY B"],
        **dict.fromkeys(
            ["quota", "bids_success", "bids_received", "premium"], _NUMBERS
        ),
    },
    "population": {
        "sheet": ["Notes", "2020"],
        **_POPULATION_EDGE_CASES,
        **{f"y{year}": _NUMBERS for year in range(2000, 2021)},
    },
    "population_revisions": {
        **_POPULATION_EDGE_CASES,
        "year": [None, 2019, 2023],
        "pop": _NUMBERS,
    },
    "indicators": {"data_series": [None, "x Total Fertility Rate"], "y2020": _NUMBERS},
    "housing": {
        "subzone": _SUBZONES,
        "estimated_completion_year": [
            None,
            "TBC",
            "2025.0",
            " 2025",
            "2024.5",
            "99999999999",
        ],
        "total_number_of_units": _NUMBERS,
    },
}
MALFORMED_BUT_UNUSED_LOT = {
    "vehicle_class": "Category C",
    "month": "soon",
    "bidding_no": "first",
}
KEYED_TABLES = ("planning_scenarios", "csv_files", "population_workbooks")
TABLES = (*EDGE_CASE_VALUES, *KEYED_TABLES)
SKEWED_KEYS = {
    "resales": "town",
    "agent_records": "salesperson_reg_num",
    "housing": "subzone",
}


def read_rows(folder, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def read_sample_files(folder, dataset: str) -> dict[str, str | bytes]:
    """Return file contents keyed by path, for `workbooks` or for one dataset's CSV files."""
    rows = read_rows(
        folder, "population_workbooks" if dataset == "workbooks" else "csv_files"
    )
    return {
        row["path"]: row["content"]
        for row in rows
        if row.get("dataset", dataset) == dataset
    }


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy and shuffle the tables, adding edge cases, duplicates and a hot key on a third of rows."""
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        for row_index, row in enumerate(rows if name in EDGE_CASE_VALUES else []):
            # Seed by revision ID so that duplicates of a revision stay identical.
            rng = random.Random(row.get("revision_id", row_index))
            if name in SKEWED_KEYS and rng.random() < 1 / 3:
                row[SKEWED_KEYS[name]] = rows[0][SKEWED_KEYS[name]]
            for column, edge_cases in EDGE_CASE_VALUES[name].items():
                if rng.random() < 0.04:
                    row[column] = rng.choice(edge_cases)
        if name in EDGE_CASE_VALUES:
            rows += rows[::17]
        if name == "auctions":
            rows.append(rows[0] | MALFORMED_BUT_UNUSED_LOT)
        random.Random(1).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def write_files(files: dict[str, str | bytes], folder: Path) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def write_csv_parts(rows: list[dict], folder: Path, n_parts: int = 3) -> str:
    """Split rows across CSV files with different column orders and line endings."""
    folder.mkdir(parents=True)
    for part in range(n_parts):
        columns = random.Random(part).sample(list(rows[0]), len(rows[0]))
        with open(
            folder / f"part {part}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file,
                columns,
                quoting=csv.QUOTE_NOTNULL,
                lineterminator=["\n", "\r\n"][part % 2],
            )
            writer.writeheader()
            writer.writerows(rows[part::n_parts])
    return str(folder)


def build_workbook(sheets: dict[str, list[list] | str]) -> bytes:
    """Build an XLSX file. Each sheet is either rows of numbers, text and None, or raw row XML."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_xml = ""
    rels_xml = ""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            sheet_path = f"xl/worksheets/s{index}.xml"
            sheets_xml += f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
            rels_xml += f'<Relationship Id="r{index}" Type="{rels_ns}/worksheet" Target="/{sheet_path}"/>'
            rows_xml = (
                rows
                if isinstance(rows, str)
                else "".join(map(_row_to_xml, enumerate(rows, 1)))
            )
            worksheet_xml = f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(sheet_path, worksheet_xml)
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
    return buffer.getvalue()


def _row_to_xml(numbered_row: tuple[int, list]) -> str:
    row_number, values = numbered_row
    cells_xml = ""
    for column, value in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", values):
        if isinstance(value, str):
            cells_xml += f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        elif value is not None:
            cells_xml += f'<c r="{column}{row_number}"><v>{value}</v></c>'
    return f'<row r="{row_number}">{cells_xml}</row>'
