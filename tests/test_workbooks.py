"""Test call sheet parsing. The corrupt files and edge-case cells are synthetic."""

import io
import zipfile
from datetime import date

import pytest

from callplan.plans.intake import ingest_workbooks
from callplan.queries import intake
from callplan.sources.store import Store
from callplan.sources.workbooks import (
    CALL_SHEET_HEADERS,
    SheetLayout,
    Workbooks,
    read_workbook_folder,
)
from tests.builders import (
    DEFAULT_CALL,
    RawXmlCell,
    make_call_sheet,
    make_call_workbook,
    table,
    make_upload,
    make_workbook,
)
from tests.support import column, rows

HEADERS = list(CALL_SHEET_HEADERS)


def decode(spark, *contents, layout=SheetLayout()):
    uploads = [
        make_upload(workbook_id, content)
        for workbook_id, content in enumerate(contents)
    ]
    return Workbooks.decode(table(spark, "workbooks", uploads), layout)


def replace_zip_member(content: bytes, member: str, transform) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(
                name,
                transform(source.read(name)) if name == member else source.read(name),
            )
    return buffer.getvalue()


def test_calls_round_trip_across_xlsx_storage_variants(spark):
    call = {**DEFAULT_CALL, "rep": " Zoë <&> ", "note": "line one\nline two 📞" * 2000}
    sheets = {
        "Read Me": {1: ["ignore"]},
        "Input Data": make_call_sheet([call], HEADERS[::-1]),
    }
    files = [
        make_workbook(sheets),
        make_workbook(sheets, shared_text=False),
        make_workbook(sheets, addressed=False),
    ]
    assert rows(decode(spark, *files).calls()) == [
        (workbook_id, 3, *call.values()) for workbook_id in range(3)
    ]


CELL_CASES = {
    "date_raw": [
        ((date(2023, 3, 15) - date(1899, 12, 30)).days, "2023-03-15"),
        (45000.99, "2023-03-15"),
        ("29.02.2023", "29.02.2023"),
        ("45000", "45000"),
        (1e30, "1e+30"),
    ],
    "time_raw": [
        (0, "00:00:00"),
        (0.5, "12:00:00"),
        (35999.6 / 86400, "10:00:00"),
        (0.999999, "23:59:59"),
        (1, "23:59:59"),
        ("9.30", "9.30"),
        (-0.5, "-0.5"),
    ],
    "contact_id": [
        (2**62 + 1, 2**62 + 1),
        (RawXmlCell("><v>5.017320009E9</v>"), 5_017_320_009),
        ("42", 42),
        ("42.0", 42),
        (42.5, None),
        (1e30, None),
        (" 42", None),
        ("none", None),
    ],
    "talk_sec": [
        (0, 0.0),
        ("-1.5", -1.5),
        ("1e3", None),
        ("NaN", None),
        (RawXmlCell('t="e"><v>#N/A</v>'), None),
    ],
    "note": [
        (
            RawXmlCell(
                't="inlineStr"><is><r><t>Ve</t></r><r><rPr/><t>ry</t></r><rPh><t>hint</t></rPh></is>'
            ),
            "Very",
        ),
        (RawXmlCell('t="str"><f>A1</f><v>computed</v>'), "computed"),
        (RawXmlCell('t="b"><v>1</v>'), "TRUE"),
        (
            "one_x000D_\ntwo _x005F_x000D_ _xD83D__xDCDE_ _x12_",
            "one\r\ntwo _x000D_ 📞 _x12_",
        ),
        (7, "7"),
        ("", None),
    ],
}


@pytest.mark.parametrize("name", CELL_CASES)
def test_cells_are_cast_to_column_type(spark, name):
    raw_values, expected = zip(*CELL_CASES[name])
    calls = decode(
        spark, make_call_workbook(*({name: value} for value in raw_values))
    ).calls()
    assert column(calls, name, order="row_no") == list(expected)


def test_skips_rows_without_values_in_column_range(spark):
    sheet = make_call_sheet([{}]) | {
        5: ["left of the range"],
        6: [None] * 12 + ["right of the range"],
        7: [None, RawXmlCell('t="e"><v>#REF!</v>'), None],
        90: [None, "footer"],
    }
    workbooks = decode(spark, make_workbook({"Input Data": sheet}))
    assert rows(workbooks.calls(), "row_no", "rep") == [(3, "Ada"), (90, "footer")]
    assert rows(workbooks.audit(), "status", "n_rows") == [("ok", 2)]


def test_invalid_files_report_status_and_yield_no_rows(spark):
    valid_workbook = make_call_workbook({}, {})
    files = [
        (b"", "unreadable"),
        (b"not a workbook", "unreadable"),
        (valid_workbook[:-30], "unreadable"),
        (
            replace_zip_member(
                valid_workbook, "xl/worksheets/sheet1.xml", lambda xml: xml[:-60]
            ),
            "unreadable",
        ),
        (
            replace_zip_member(
                valid_workbook, "xl/workbook.xml", lambda xml: b"<document/>"
            ),
            "unreadable",
        ),
        (make_workbook({"input data": make_call_sheet([{}])}), "no_sheet"),
        (make_workbook({"Input Data": {}}), "bad_header"),
        (
            make_workbook(
                {"Input Data": make_call_sheet([{}], ["Date", *HEADERS[1:]])}
            ),
            "bad_header",
        ),
        (
            make_workbook({"Input Data": make_call_sheet([{}], ["Spare", *HEADERS])}),
            "bad_header",
        ),
        (make_call_workbook(), "ok"),
    ]
    workbooks = decode(spark, *(content for content, _ in files))
    assert column(workbooks.audit(), "status", order="workbook_id") == [
        status for _, status in files
    ]
    assert column(workbooks.audit(), "n_rows", order="workbook_id") == [None] * 9 + [0]
    assert workbooks.calls().isEmpty()


def test_decodes_custom_sheet_layout(spark):
    layout = SheetLayout(
        "Calls",
        header_row=1,
        first_column="A",
        headers={"Who": "rep", "Id": "contact_id"},
    )
    content = make_workbook({"Calls": {1: ["Id", "Who"], 2: [7, "Ada"]}})
    assert rows(decode(spark, content, layout=layout).calls()) == [(0, 2, "Ada", 7)]


def test_folder_ingestion_is_idempotent(spark, tmp_path, output):
    folder = tmp_path / "call sheets"
    (folder / "north").mkdir(parents=True)
    (folder / "north" / "week 1 (100%).xlsx").write_bytes(
        make_call_workbook({"rep": "Ada"}, {"rep": "Bo"})
    )
    (folder / "SOUTH.XLSX").write_bytes(make_call_workbook({"rep": "Cy"}))
    (folder / "north" / "broken 1.xlsx").write_bytes(b"broken")
    (folder / "north" / "empty 1.xlsx").write_bytes(b"")
    (folder / "notes.txt").write_text("not a workbook")

    first_run, second_run = (
        rows(ingest_workbooks(read_workbook_folder(spark, str(folder)), output))
        for _ in range(2)
    )
    assert first_run == second_run
    assert rows(Store(spark, output).read("calls"), "rep") == [
        ("Ada",),
        ("Bo",),
        ("Cy",),
    ]
    assert rows(Store(spark, output).read("bad_files"), "file_name", "status") == [
        ("north/broken 1.xlsx", "unreadable"),
        ("north/empty 1.xlsx", "unreadable"),
    ]


def test_audit_row_counts_match_ingested_rows(spark, larger_sample_dir):
    ingested_counts = (
        intake.ingest_workbooks(spark, larger_sample_dir).groupBy("workbook_id").count()
    )
    audit = intake.audit_workbooks(spark, larger_sample_dir)
    assert rows(audit.filter("n_rows > 0"), "workbook_id", "n_rows") == rows(
        ingested_counts
    )
