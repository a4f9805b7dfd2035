"""Call log ingestion: load workbooks, validate and profile the rows, and merge edits into the stored log."""

from pyspark.sql import DataFrame

from callplan.operators import changes, profiling
from callplan.operators.cleaning import clean_visits, rejected
from callplan.session import run_in_parallel
from callplan.sources.keyed import KeyedTable
from callplan.sources.scratch import scratch_scope
from callplan.sources.store import Store, Version
from callplan.sources.tables import check_schema
from callplan.sources.workbooks import SheetLayout, Workbooks

CLEAN_COLUMNS = (
    "visit_id",
    "rep",
    "contact_id",
    "contact_name",
    "specialty",
    "product",
    "visit_date",
    "weekday",
    "minute_of_day",
    "reached",
)


@scratch_scope()
def ingest_workbooks(
    uploads: DataFrame, output: str, layout: SheetLayout = SheetLayout()
) -> DataFrame:
    """Publish the sheet rows as ``calls`` and the rejected uploads as ``bad_files``; return the calls."""
    workbooks = Workbooks.decode(uploads, layout)
    with Store(uploads.sparkSession, output).publish() as version:
        return version.write_all(
            {"calls": workbooks.calls(), "bad_files": workbooks.bad_files()}
        )["calls"]


def validate_log(visits: DataFrame, output: str) -> DataFrame:
    """Publish ``clean`` and ``quarantine`` if their row counts reconcile with the input; return the cleaned calls."""
    check_schema(visits, "visits")
    with Store(visits.sparkSession, output).publish() as version:
        tables = {
            "clean": clean_visits(visits).select(*CLEAN_COLUMNS),
            "quarantine": rejected(visits),
        }
        calls, quarantine = version.write_all(tables).values()
        n_total, n_clean, n_quarantined = run_in_parallel(
            version.spark, [visits.count, calls.count, quarantine.count]
        )
        if n_clean + n_quarantined != n_total:
            raise RuntimeError(
                f"{n_clean} clean and {n_quarantined} quarantined rows do not add up to {n_total}"
            )
        return calls


@scratch_scope()
def profile_log(visits: DataFrame, output: str) -> DataFrame:
    """Publish the profile tables and a single-row ``summary``; return the summary."""
    with Store(visits.sparkSession, output).publish() as version:
        tables = write_profile(version, visits)
        summary = profiling.summarize_call_log(
            visits, tables["visits_per_rep"], tables["visits_per_contact"]
        )
        return version.write("summary", summary)


def write_profile(version: Version, visits: DataFrame) -> dict[str, DataFrame]:
    """Write the log's null profile and its call counts per contact, rep and weekday."""
    reports = {
        "null_profile": profiling.null_profile,
        "visits_per_contact": profiling.visits_per_contact,
        "visits_per_rep": profiling.visits_per_rep,
        "visits_per_weekday": profiling.visits_per_weekday,
    }
    jobs = [
        lambda name=name: version.write(name, reports[name](visits)) for name in reports
    ]
    return dict(zip(reports, run_in_parallel(version.spark, jobs)))


def merge_changes(visits: DataFrame, edits: DataFrame, output: str) -> DataFrame:
    """Merge edits into the log stored in ``output`` and return the updated log.

    The first run stores ``visits`` as the initial snapshot. Each run upserts only the edits that take effect.
    """
    store = Store(visits.sparkSession, output)
    ledger = KeyedTable(store, "ledger", ("visit_id",))
    if not ledger.exists():
        with store.publish() as version:
            ledger.upsert(version, changes.visits_to_ledger(visits))
    with store.publish() as version:
        newer_edits = changes.filter_newer_edits(
            ledger.read(around=edits), changes.get_latest_edits(edits)
        )
        ledger.upsert(version, newer_edits.drop("previous"))
    return changes.get_current_visits(ledger.read())
