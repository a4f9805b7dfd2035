import pytest

from callplan.cli import main
from callplan.queries.catalog import get_all_queries
from callplan.sources.store import Store
from tests.builders import MISSED, REACHED, make_call_workbook
from tests.support import rows


def test_list_describes_every_query_on_one_line(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_publishes_report_under_query_name(spark, awkward_dir, output, capsys):
    main(["run", "visits_per_rep", "--data", awkward_dir, "--output", output], spark)
    assert Store(spark, output).read("visits_per_rep").count() == 9
    assert "first_visit_id" in capsys.readouterr().out


def test_ingest_loads_workbook_directory(spark, tmp_path, output):
    (tmp_path / "calls.xlsx").write_bytes(make_call_workbook({}, {}))
    main(["ingest", "--workbooks", str(tmp_path), "--output", output], spark)
    assert Store(spark, output).read("calls").count() == 2


def test_plan_uses_observed_hours_and_publishes_call_sheets(spark, tmp_path, output):
    calls = [
        {
            "contact_id": n,
            "contact_name": f"Dr {n}",
            "time_raw": f"0{5 + n % 2}:00:00",
            "outcome": outcome,
        }
        for n, outcome in enumerate([REACHED, MISSED, MISSED] * 10)
    ]
    (tmp_path / "calls.xlsx").write_bytes(make_call_workbook(*calls))
    main(
        ["plan", "--observed-day", "--workbooks", str(tmp_path), "--output", output],
        spark,
    )
    schedule_df, call_sheets_df = (
        Store(spark, output).read(name) for name in ("schedule", "call_sheets")
    )
    assert schedule_df.filter("slot_minute BETWEEN 300 AND 360").count() == 30
    assert rows(call_sheets_df, "contact_id", "slot_no") == rows(
        schedule_df, "contact_id", "slot_no"
    )
    assert rows(call_sheets_df, "contact_id", "contact_name", "specialty") == [
        (n, f"Dr {n}", "Cardiology") for n in range(30)
    ]


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["run", "everything", "--data", "in", "--output", "out"])
