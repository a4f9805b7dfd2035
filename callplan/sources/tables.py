"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data folder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Call columns shared by the call log, change records and workbooks.
CALL_COLUMNS = {
    "rep": "string",
    "contact_id": "bigint",
    "contact_name": "string",
    "specialty": "string",
    "product": "string",
    "date_raw": "string",
    "time_raw": "string",
    "outcome": "string",
    "dial_sec": "double",
    "talk_sec": "double",
    "note": "string",
}

SCHEMAS = {
    "visits": {"visit_id": "bigint", **CALL_COLUMNS, "logged_at": "timestamp_ntz"},
    "visit_changes": {
        "change_id": "bigint",
        "visit_id": "bigint",
        "changed_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **CALL_COLUMNS,
    },
    "workbooks": {
        "workbook_id": "bigint",
        "uploaded_at": "timestamp_ntz",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "bookings": {
        "booking_id": "bigint",
        "rep": "string",
        "contact_id": "bigint",
        "contact_name": "string",
        "specialty": "string",
        "product": "string",
        "slot_no": "int",
        "booked_at": "timestamp_ntz",
    },
    "slot_offers": {
        "visit_id": "bigint",
        "rep": "string",
        "contact_id": "bigint",
        "slot_no": "int",
        "score": "bigint",
    },
    "scorecard": {"term": "string", "champion": "bigint", "challenger": "bigint"},
    "rep_weights": {"rep": "string", "champion": "bigint", "challenger": "bigint"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def check_schema(df: DataFrame, name: str) -> None:
    """Validate ``df`` against the table's schema, raising one error listing all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    errors = []
    for column, expected_type in SCHEMAS[name].items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif actual_types[column].removesuffix("_ntz") != expected_type.removesuffix(
            "_ntz"
        ):
            errors.append(
                f"{column} is {actual_types[column]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {name}: " + "; ".join(errors))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, validate its schema and select the declared columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    check_schema(df, name)
    return df.selectExpr(*SCHEMAS[name])


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )
    # Raise maxFileAge: by default, Spark skips files over a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )
    # The file stream source rejects single-file paths, so use a glob that matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_local_df(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory columns via Arrow, without starting Python workers."""
    return spark.createDataFrame(pa.table(dict(columns)), schema)
