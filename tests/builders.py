"""Builders for small test tables and workbooks. All names, notes and malformed values are synthetic."""

import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from callplan.sources.tables import CALL_COLUMNS, SCHEMAS
from callplan.sources.workbooks import CALL_SHEET_HEADERS

REACHED, MISSED = "Ulasildi", "Ulasilamadi"
BASE_TIMESTAMP = datetime(2023, 3, 1, 12)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_CALL = {
    "rep": "Ada",
    "contact_id": 10,
    "contact_name": "Dr One",
    "specialty": "Cardiology",
    "product": "Alpha",
    "date_raw": "2023-03-01",
    "time_raw": "09:00:00",
    "outcome": REACHED,
    "dial_sec": 2.0,
    "talk_sec": 30.0,
    "note": None,
}

MODEL_TERMS = {
    "intercept": (-900_000, 100_000),
    "minute_of_day": (-931, 407),
    "n_visits": (-41, 3),
    "success_rate": (3_100_001, -700_001),
    "weekday=Tuesday": (200_000, 0),
    "weekday=Thursday": (200_000, 90_000),
    "weekday=Sunday": (-150_000, 90_000),
    "specialty=Cardiology": (-115_000, 26_000),
    "product=Alpha": (50_000, -20_000),
    "product=a=b": (70_000, 5),
}


def make_visit(visit_id: int, **overrides) -> dict:
    return {
        "visit_id": visit_id,
        **DEFAULT_CALL,
        "logged_at": BASE_TIMESTAMP,
        **overrides,
    }


def make_edit(
    change_id: int, visit_id: int, hour: int, withdrawn: bool = False, **overrides
) -> dict:
    call = dict.fromkeys(CALL_COLUMNS) if withdrawn else {**DEFAULT_CALL, **overrides}
    changed_at = BASE_TIMESTAMP + timedelta(hours=hour)
    return {
        "change_id": change_id,
        "visit_id": visit_id,
        "changed_at": changed_at,
        "withdrawn": withdrawn,
        **call,
    }


def make_booking(booking_id: int, hour: int = 0, **overrides) -> dict:
    return {
        "booking_id": booking_id,
        **DEFAULT_CALL,
        "slot_no": 5,
        "booked_at": BASE_TIMESTAMP + timedelta(hours=hour),
        **overrides,
    }


def make_upload(
    workbook_id: int, content: bytes, file_name: str = "calls.xlsx", hour: int = 0
) -> dict:
    uploaded_at = BASE_TIMESTAMP + timedelta(hours=hour)
    return {
        "workbook_id": workbook_id,
        "uploaded_at": uploaded_at,
        "file_name": file_name,
        "file_bytes": content,
    }


def make_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )
    return spark.createDataFrame(make_arrow_table(name, records), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables and a default scorecard to ``folder`` and return its path. Other tables are empty."""
    terms = [
        {"term": term, "champion": first, "challenger": second}
        for term, (first, second) in MODEL_TERMS.items()
    ]
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, {"scorecard": terms, **tables}.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_edge_case_call(rng: random.Random) -> dict:
    """Generate a random call that is likely to have hot keys, spelling variants, malformed values or nulls."""
    contact_id = 1 if rng.random() < 1 / 3 else rng.randrange(2, 160)
    call = {
        "rep": (
            "Desk"
            if rng.random() < 1 / 3
            else rng.choice(["Ada", "ADA", "Ada ", "Zoë", "ﬁn", "😀", "", "bo"])
        ),
        "contact_id": contact_id,
        "contact_name": rng.choice(
            [f"Dr {contact_id}"] * 12 + ["", "Dr José", "Dr José"]
        ),
        "specialty": rng.choice(["Cardiology", "cardiology", "Ear, Nose & Throat"]),
        "product": rng.choice(["Alpha", "a=b", "it's"]),
        "date_raw": str(date(2023, 3, 20) + timedelta(rng.randrange(20))),
        "time_raw": f"{rng.choice([8, 8, 13, 19, 23])}:{rng.choice([0, 59]):02}:{rng.randrange(60):02}".zfill(
            8
        ),
        "outcome": rng.choice(
            [REACHED] * 3 + [MISSED] * 4 + ["Ulasilmadi", "ulasildi", "Ulasildi "]
        ),
        "dial_sec": rng.choice([0.0, 1.5, 6.9, 6.9, 2.25, -1.0, float("nan")]),
        "talk_sec": rng.choice(
            [0.0, 12.34, 53.1, 53.11, 90_000.0, float("inf"), float("nan")]
        ),
        "note": rng.choice([None, "call\nback"]),
    }
    if rng.random() < 0.12:
        dotted_dates = [
            "29.02.2023",
            "29.2.2024",
            "0.3.2023",
            "99.12.2023",
            "1.13.2023",
            "1.0.2023",
            "7.3",
            "1.1.23",
        ]
        call["date_raw"] = rng.choice(
            [
                *dotted_dates,
                "2023-02-30",
                "2023-3-1",
                "2023-03-01\n",
                " 2023-03-01",
                "tbc",
                "",
            ]
        )
    if rng.random() < 0.05:
        call["time_raw"] = rng.choice(
            [
                "24:00:00",
                "12:60:00",
                "12:00:60",
                "9:30:00",
                "09:30:00\n",
                "٠٩:٣٠:٠٠",
                "",
            ]
        )
    return {
        name: None if rng.random() < 0.015 else value for name, value in call.items()
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    visits = [
        make_visit(
            visit_id,
            **make_edge_case_call(rng),
            logged_at=datetime(2023, 3, 20) + timedelta(rng.uniform(0, 25)),
        )
        for visit_id in [-(2**63), 2**63 - 1, *rng.sample(range(-50, 900), 400)]
    ]
    edits = [
        make_edit(
            change_id,
            rng.randrange(-50, 100),
            rng.randrange(3),
            rng.random() < 0.2,
            **make_edge_case_call(rng),
        )
        for change_id in rng.sample(range(1000), 200)
    ]
    slots = [200, 200, 200, 201, 600, 0, 1399, 1400, -1, None]
    bookings = [
        make_booking(
            i, rng.randrange(3), **make_edge_case_call(rng), slot_no=rng.choice(slots)
        )
        for i in range(120)
    ]
    scores = [None, -5, 0, 7, 7, 7, 30, 31, 900]
    offers = [
        {**call, "slot_no": slot_no, "score": rng.choice(scores)}
        for call in visits[:150]
        for slot_no in rng.sample([-3, 0, 1, 2, 3, 700, 5000], 3)
    ]
    weights = [
        {"rep": rep, "champion": weight, "challenger": -weight}
        for rep, weight in {
            "Desk": 40_000,
            "Ada": 300_000,
            "Zoë": -250_000,
            "bo": 600_000,
            "idle": 9,
        }.items()
    ]
    return {
        "visits": visits,
        "visit_changes": edits + edits[:20],
        "bookings": bookings,
        "slot_offers": offers + offers[:30],
        "rep_weights": weights,
    }


def write_edge_case_tables(folder: Path) -> str:
    return write_tables(folder, **make_edge_case_tables())


class RawXmlCell(str):
    """A cell given as its attributes and content, such as ``t="e"><v>#N/A</v>``."""


def make_call_sheet(
    calls: Sequence[Mapping], headers: Sequence[str] = tuple(CALL_SHEET_HEADERS)
) -> dict[int, list]:
    """Build sheet rows starting at column A: a title, the headers from column B, and the calls from row 3."""
    rows = [
        [
            None,
            *(
                {**DEFAULT_CALL, **call}.get(CALL_SHEET_HEADERS.get(name))
                for name in headers
            ),
        ]
        for call in calls
    ]
    return {
        1: [None, "Call sheet"],
        2: ["No", *headers],
        **dict(enumerate(rows, start=3)),
    }


def make_workbook(
    sheets: Mapping[str, Mapping[int, Sequence]],
    shared_text: bool = True,
    addressed: bool = True,
) -> bytes:
    """Build an .xlsx file from named sheets, each a mapping of row number to cell values."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(address: str, value) -> str:
        tag_start = f'<c r="{address}" ' if addressed else "<c "
        if isinstance(value, RawXmlCell):
            return f"{tag_start}{value}</c>"
        if not isinstance(value, str):
            return (
                f"{tag_start}/>" if value is None else f"{tag_start}><v>{value}</v></c>"
            )
        if not shared_text:
            return f'{tag_start}t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'{tag_start}t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(f"{chr(ord('A') + index)}{row_no}", value)
            for index, value in enumerate(values)
        )
        return (
            f'<row r="{row_no}">{cells}</row>' if addressed else f"<row>{cells}</row>"
        )

    def render_relationships(targets: Mapping[str, str]) -> str:
        rels = (
            f'<Relationship Id="{path}" Type="{rel_ns}/{kind}" Target="{path}"/>'
            for path, kind in targets.items()
        )
        return f"<Relationships>{''.join(rels)}</Relationships>"

    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{path}"/>' for name, path in sheet_paths.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", render_relationships({"xl/workbook.xml": "officeDocument"})
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_ns} xmlns:r="{rel_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        parts = {
            **dict.fromkeys(sheet_paths.values(), "worksheet"),
            "/xl/sharedStrings.xml": "sharedStrings",
        }
        archive.writestr("xl/_rels/workbook.xml.rels", render_relationships(parts))
        for name, path in sheet_paths.items():
            rows_xml = "".join(
                render_row(row_no, values) for row_no, values in sheets[name].items()
            )
            archive.writestr(
                f"xl/{path}",
                f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_ns}>{''.join(shared_strings)}</sst>"
        )
    return buffer.getvalue()


def make_call_workbook(*calls: Mapping) -> bytes:
    return make_workbook({"Input Data": make_call_sheet(calls)})
