"""Ingest a stream of workbook uploads. A newer valid upload replaces the existing rows of the same file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from callplan.sources.keyed import DELETED_COLUMN, KeyedTable
from callplan.sources.scratch import materialize
from callplan.sources.store import Store, Version
from callplan.sources.workbooks import SheetLayout, Workbooks
from callplan.streaming.runner import run_stream


def track_workbooks(
    uploads: DataFrame,
    output: str,
    layout: SheetLayout = SheetLayout(),
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``calls`` from each file's latest valid upload, and append rejected uploads to ``bad_files``."""
    store = Store(uploads.sparkSession, output)
    calls = KeyedTable(store, "calls", ("file_name",))
    files = KeyedTable(store, "files", ("file_name",))

    def load_batch(version: Version, batch: DataFrame) -> None:
        workbooks = Workbooks.decode(batch, layout)
        newer_uploads = materialize(_filter_newer_uploads(workbooks.audit(), files))
        upload_keys = newer_uploads.select("file_name", "upload.workbook_id")
        new_calls = (
            workbooks.calls()
            .join(upload_keys, "workbook_id")
            .withColumn(DELETED_COLUMN, lit(False))
        )
        # The tombstone deletes a file's old rows even if its new upload contains no calls.
        tombstones = upload_keys.withColumn(DELETED_COLUMN, lit(True))
        calls.upsert(
            version, new_calls.unionByName(tombstones, allowMissingColumns=True)
        )
        files.upsert(version, newer_uploads)
        version.write("bad_files", workbooks.bad_files())

    run_stream(uploads, store, load_batch, interval)
    return calls.read().select(
        "file_name", "row_no", "workbook_id", *layout.headers.values()
    )


def _filter_newer_uploads(audit: DataFrame, files: KeyedTable) -> DataFrame:
    """Return each file's latest valid ``upload`` in the batch, unless the same or a newer one is already stored."""
    max_upload = F.max(struct("uploaded_at", "workbook_id")).alias("upload")
    latest_uploads = audit.filter("status = 'ok'").groupBy("file_name").agg(max_upload)
    if not files.exists():
        return latest_uploads
    stored = files.read(around=latest_uploads).withColumnRenamed("upload", "stored")
    return (
        latest_uploads.join(stored, "file_name", "left")
        .filter("stored IS NULL OR upload > stored")
        .drop("stored")
    )
