"""Parse uploaded call sheets into typed rows, processing files in parallel.

An upload is a row of ``workbook_id``, ``uploaded_at``, ``file_name`` and ``file_bytes``.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    floor,
    get,
    least,
    lit,
    substr,
    when,
    xxhash64,
)

from callplan.functions.dates import SECONDS_PER_DAY, format_clock_time
from callplan.sources.files import Folder
from callplan.sources.scratch import materialize
from callplan.sources.tables import CALL_COLUMNS, create_local_df
from callplan.sources.xlsx import (
    Cell,
    MissingSheetError,
    column_letters_to_number,
    read_sheet,
)

# Maps each call sheet header to its output column.
CALL_SHEET_HEADERS = {
    "Representative Name": "rep",
    "HCP Integration ID": "contact_id",
    "HCP Name": "contact_name",
    "Specialty Name": "specialty",
    "Product Name": "product",
    "Date": "date_raw",
    "Activity Time": "time_raw",
    "Reach": "outcome",
    "Dialing Time (sec)": "dial_sec",
    "Talk Time (sec)": "talk_sec",
    "Call Note": "note",
}

# Excel serial dates count days from this epoch. The range covers the years 1 to 9999.
EXCEL_EPOCH = "1899-12-30"
EXCEL_SERIAL_DATE_RANGE = (-693_593, 2_958_465)

DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

UPLOAD_COLUMNS = ("workbook_id", "uploaded_at", "file_name")
DECODED_SCHEMA = "status string, problem string, n_rows bigint, row_no int, texts array<string>, numbers array<string>"


@dataclass(frozen=True)
class SheetLayout:
    """Location of the call data. Headers are contiguous in one row from ``first_column``, in any order."""

    sheet: str = "Input Data"
    header_row: int = 2
    first_column: str = "B"
    headers: Mapping[str, str] = field(default_factory=CALL_SHEET_HEADERS.copy)


class HeaderError(ValueError):
    """Raised when the sheet's header row does not match the expected layout."""


@dataclass(frozen=True)
class Workbooks:
    """Decoded uploads, with one status row per upload and one data row per call."""

    decoded: DataFrame
    layout: SheetLayout

    @classmethod
    def decode(
        cls, uploads: DataFrame, layout: SheetLayout = SheetLayout()
    ) -> "Workbooks":
        """Decode each file once. Invalid files get an error status instead of failing the job."""
        files = uploads.select(*UPLOAD_COLUMNS, "file_bytes")
        # Decoding is CPU-intensive, so even a small input is worth repartitioning across all cores.
        parallelism = uploads.sparkSession.sparkContext.defaultParallelism
        if files.rdd.getNumPartitions() < parallelism:
            files = files.repartition(parallelism, "workbook_id")
        schema = f"{files.drop('file_bytes').schema.toDDL()}, {DECODED_SCHEMA}"
        return cls(
            materialize(
                files.mapInArrow(partial(_decode_uploads, layout=layout), schema)
            ),
            layout,
        )

    def audit(self) -> DataFrame:
        """Return each upload's ``status``: 'ok' (with ``n_rows``), 'unreadable', 'no_sheet' or 'bad_header'."""
        return self.decoded.filter("row_no IS NULL").select(
            *UPLOAD_COLUMNS, "status", "problem", "n_rows"
        )

    def bad_files(self) -> DataFrame:
        """Return the rejected uploads with their ``status`` and ``problem``."""
        return self.audit().filter("status <> 'ok'").drop("n_rows")

    def calls(self) -> DataFrame:
        """Return the sheet rows cast to the call log schema, keyed by ``workbook_id`` and ``row_no``."""
        typed_columns = (
            _cast_cell_value(column, get("texts", index), get("numbers", index)).alias(
                column
            )
            for index, column in enumerate(self.layout.headers.values())
        )
        return self.decoded.filter("row_no IS NOT NULL").select(
            "workbook_id", "row_no", *typed_columns
        )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the .xlsx files in ``folder`` as uploads. ``workbook_id`` is a hash of the relative path."""
    files = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[xX][lL][sS][xX]",
    )
    root = Folder(spark, folder)
    uploads = files.select(
        substr("path", lit(len(root.uri) + 2)).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        col("content").alias("file_bytes"),
    )
    # Spark lists zero-byte files but returns no rows for them, and they must be reported as invalid.
    # Scan the folder for them only if rows are missing, and keep only their names.
    n_empty = len(files._jdf.inputFiles()) - files.count()
    names = list(islice(filter(_is_visible_workbook, root.empty_files()), n_empty))
    empty_files = create_local_df(
        spark, {"file_name": names}, "file_name string"
    ).withColumn("file_bytes", lit(b""))
    return uploads.unionByName(empty_files, allowMissingColumns=True).withColumn(
        "workbook_id", xxhash64("file_name")
    )


def _is_visible_workbook(path: str) -> bool:
    return path.lower().endswith(".xlsx") and not any(
        part.startswith((".", "_")) for part in path.split("/")
    )


def _cast_cell_value(column: str, text: Column, number: Column) -> Column:
    if column == "date_raw":
        days = number.try_cast("double")
        date = when(
            days.between(*EXCEL_SERIAL_DATE_RANGE),
            date_add(lit(EXCEL_EPOCH), floor(days).cast("int")),
        )
        return coalesce(text, date.cast("string"), number)
    if column == "time_raw":
        day_fraction = number.try_cast("double")
        # Clamp to 23:59:59 so that rounding cannot roll over into the day after the call's date.
        rounded_seconds = least(
            floor(day_fraction * SECONDS_PER_DAY + 0.5), lit(SECONDS_PER_DAY - 1)
        )
        seconds = when(day_fraction.between(0, 1), rounded_seconds)
        return coalesce(text, format_clock_time(seconds), number)

    data_type = CALL_COLUMNS.get(column, "string")
    if data_type == "string":
        return coalesce(text, number)
    numeric_text = coalesce(number, when(text.rlike(DECIMAL_PATTERN), text))
    if data_type == "bigint":
        decimal_value = numeric_text.try_cast("decimal(38,18)")
        return when(
            decimal_value == floor(decimal_value), decimal_value.try_cast(data_type)
        )
    return numeric_text.try_cast(data_type)


def _decode_uploads(
    batches: Iterator[pa.RecordBatch], layout: SheetLayout
) -> Iterator[pa.RecordBatch]:
    list_type = pa.list_(pa.string())
    for batch in batches:
        for index, content in enumerate(batch["file_bytes"]):
            status, error_message, rows = _try_parse_call_sheet(content.as_py(), layout)
            nulls, cell_rows = [None] * len(rows), rows.values()
            upload_metadata = batch.select(UPLOAD_COLUMNS).take(
                [index] * (len(rows) + 1)
            )
            yield pa.record_batch(
                {
                    **dict(zip(UPLOAD_COLUMNS, upload_metadata.columns)),
                    "status": pa.array([status, *nulls], pa.string()),
                    "problem": pa.array([error_message, *nulls], pa.string()),
                    "n_rows": pa.array(
                        [None if error_message else len(rows), *nulls], pa.int64()
                    ),
                    "row_no": pa.array([None, *rows], pa.int32()),
                    "texts": pa.array(
                        [None, *([cell.text for cell in row] for row in cell_rows)],
                        list_type,
                    ),
                    "numbers": pa.array(
                        [None, *([cell.number for cell in row] for row in cell_rows)],
                        list_type,
                    ),
                }
            )


def _try_parse_call_sheet(
    content: bytes, layout: SheetLayout
) -> tuple[str, str | None, dict[int, list[Cell]]]:
    try:
        return "ok", None, _parse_call_sheet(content, layout)
    except MissingSheetError as error:
        return "no_sheet", str(error), {}
    except HeaderError as error:
        return "bad_header", str(error), {}
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, deflate or XML readers.
        return "unreadable", repr(error), {}


def _parse_call_sheet(content: bytes, layout: SheetLayout) -> dict[int, list[Cell]]:
    """Return the non-empty rows below the header, with cells in ``layout.headers`` order."""
    rows = dict(read_sheet(content, layout.sheet))
    start = column_letters_to_number(layout.first_column)
    header = rows.get(layout.header_row, {})
    header_columns = {
        header.get(column, Cell()).text: column
        for column in range(start, start + len(layout.headers))
    }
    if missing := [name for name in layout.headers if name not in header_columns]:
        raise HeaderError(f"missing headers: {', '.join(missing)}")
    columns = [header_columns[name] for name in layout.headers]
    return {
        row_no: [cells.get(column, Cell()) for column in columns]
        for row_no, cells in rows.items()
        if row_no > layout.header_row and not cells.keys().isdisjoint(columns)
    }
