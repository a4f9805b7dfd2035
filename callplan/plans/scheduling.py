"""Build and publish a weekly schedule from a call log or its source workbooks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callplan.assignment.dense import assign_dense
from callplan.assignment.greedy import greedy_assign
from callplan.assignment.passes import check_conflict_free
from callplan.assignment.schedules import Planner, call_sheets, diff_schedules
from callplan.functions.numbers import sigmoid
from callplan.models.logistic import LogisticModel, fit_balanced_logistic
from callplan.models.network_training import fit_network
from callplan.models.scorecard import Scorecard
from callplan.models.training import TrainingSet
from callplan.operators.changes import apply_edits
from callplan.operators.cleaning import rejected
from callplan.operators.history import enrich_log
from callplan.operators.ordering import with_row_number
from callplan.operators.profiling import infer_slot_grid
from callplan.operators.slots import REP_SLOT_KEY, DEFAULT_SLOT_GRID, SlotGrid
from callplan.plans.intake import write_profile
from callplan.plans.modelling import write_evaluation
from callplan.session import run_in_parallel
from callplan.sources.scratch import scratch_scope
from callplan.sources.store import Store, Version
from callplan.sources.workbooks import Workbooks, read_workbook_folder

SLOT_COLUMNS = ("slot_no", "slot_weekday", "slot_minute")
CONTACT_HISTORY_COLUMNS = ("n_visits", "success_rate")


def write_schedule(
    version: Version, schedule: DataFrame, rebalance: bool = True
) -> DataFrame:
    """Write ``schedule`` partitioned by weekday and return the written table. A conflict fails the run.

    Direct ``Planner`` output is already evenly partitioned, so it can skip the ``rebalance`` shuffle.
    """
    # Rebalancing keeps the file count low for a small schedule and still splits a large weekday across tasks.
    output_df = schedule.hint("rebalance", "slot_weekday") if rebalance else schedule
    written_df = version.write("schedule", output_df, partition_by=["slot_weekday"])
    check_conflict_free(written_df, REP_SLOT_KEY)
    return written_df


def plan_from_workbook_folder(
    spark: SparkSession, folder: str, output: str, **options
) -> DataFrame:
    """Run ``plan_from_workbooks`` on a folder of .xlsx files."""
    return plan_from_workbooks(read_workbook_folder(spark, folder), output, **options)


@scratch_scope()
def plan_from_workbooks(
    uploads: DataFrame,
    output: str,
    grid: SlotGrid | None = DEFAULT_SLOT_GRID,
    with_call_sheets: bool = False,
) -> DataFrame:
    """Load, validate, profile, train, evaluate and plan; publish every step's tables and return the plan.

    If ``grid`` is None, it is inferred from the call times in the workbooks.
    """
    spark = uploads.sparkSession
    workbooks = Workbooks.decode(uploads)
    visits = with_row_number(workbooks.calls(), ["workbook_id", "row_no"], "visit_id")
    grid = grid or infer_slot_grid(visits) or DEFAULT_SLOT_GRID
    with Store(spark, output).publish() as version:

        def write_quality_reports() -> None:
            version.write_all(
                {
                    "bad_files": workbooks.bad_files(),
                    "quarantine": rejected(visits).drop("visit_id"),
                }
            )
            write_profile(version, visits.drop("workbook_id", "row_no"))

        (dataset, model), _ = run_in_parallel(
            spark, [partial(_train, visits), write_quality_reports]
        )

        def write_model() -> None:
            version.write_all(model.tables())
            write_evaluation(version, model.predict(dataset.rows))

        def write_plan() -> DataFrame:
            plan = Planner(dataset.rows, model, CONTACT_HISTORY_COLUMNS).week(grid)
            if with_call_sheets:
                version.write("call_sheets", call_sheets(plan, visits, grid))
            plan_with_lineage = plan.join(
                visits.select("visit_id", "workbook_id", "row_no", "product"),
                "visit_id",
            )
            columns = (
                "contact_id",
                "workbook_id",
                "row_no",
                "rep",
                "product",
                *SLOT_COLUMNS,
                "p_success",
            )
            return write_schedule(version, plan_with_lineage.select(*columns))

        return run_in_parallel(spark, [write_plan, write_model])[0]


@scratch_scope()
def plan_from_log(
    visits: DataFrame, output: str, grid: SlotGrid = DEFAULT_SLOT_GRID
) -> DataFrame:
    """Train the balanced logistic model and build a plan with it; publish the model, ``quarantine`` and plan."""
    dataset, model = _train(visits)
    with Store(visits.sparkSession, output).publish() as version:

        def write_plan() -> DataFrame:
            plan = Planner(dataset.rows, model, ["product"]).week(grid)
            columns = (
                "contact_id",
                "visit_id",
                "rep",
                "product",
                *SLOT_COLUMNS,
                "p_success",
            )
            return write_schedule(version, plan.select(*columns))

        write_model_and_quarantine = partial(
            version.write_all, {**model.tables(), "quarantine": rejected(visits)}
        )
        return run_in_parallel(version.spark, [write_plan, write_model_and_quarantine])[
            0
        ]


@scratch_scope()
def plan_with_scorecard(
    visits: DataFrame,
    scorecard: Scorecard,
    output: str,
    grid: SlotGrid = DEFAULT_SLOT_GRID,
) -> DataFrame:
    """Build, publish and return a plan using a stored model."""
    with Store(visits.sparkSession, output).publish() as version:
        return write_schedule(
            version, _build_scorecard_plan(visits, scorecard, grid), rebalance=False
        )


@scratch_scope()
def plan_call_sheets(
    visits: DataFrame, scorecard: Scorecard, output: str, grid: SlotGrid | None = None
) -> DataFrame:
    """Publish and return ``call_sheets`` planned with a stored model. By default, infer the grid from the log."""
    grid = grid or infer_slot_grid(visits) or DEFAULT_SLOT_GRID
    plan = Planner(enrich_log(visits), scorecard, CONTACT_HISTORY_COLUMNS).week(grid)
    with Store(visits.sparkSession, output).publish() as version:
        sheets = version.write("call_sheets", call_sheets(plan, visits, grid))
        check_conflict_free(sheets, REP_SLOT_KEY)
        return sheets


@scratch_scope()
def plan_with_network(
    visits: DataFrame, output: str, grid: SlotGrid = DEFAULT_SLOT_GRID
) -> DataFrame:
    """Train the neural network and build a plan with it, so the best call time can vary by contact."""
    dataset = TrainingSet.build(visits)
    model = fit_network(dataset.train, dataset.space).model
    with Store(visits.sparkSession, output).publish() as version:

        def write_plan() -> DataFrame:
            plan = grid.describe(
                assign_dense(
                    model.profiles(dataset.rows), model.slot_scorer(grid), grid.size
                )
            )
            p_success = sigmoid(col("score")).alias("p_success")
            return write_schedule(
                version,
                plan.select("contact_id", "visit_id", "rep", *SLOT_COLUMNS, p_success),
            )

        return run_in_parallel(
            version.spark, [write_plan, partial(version.write_all, model.tables())]
        )[0]


@scratch_scope()
def plan_from_offers(
    offers: DataFrame, output: str, grid: SlotGrid = DEFAULT_SLOT_GRID
) -> DataFrame:
    """Build, publish and return a plan from externally scored offers, ignoring slots outside the grid."""
    plan = grid.describe(greedy_assign(offers.filter(grid.contains(col("slot_no")))))
    with Store(offers.sparkSession, output).publish() as version:
        return write_schedule(
            version,
            plan.select("contact_id", "visit_id", "rep", *SLOT_COLUMNS, "score"),
        )


@scratch_scope()
def replan(
    visits: DataFrame,
    edits: DataFrame,
    scorecard: Scorecard,
    output: str,
    grid: SlotGrid = DEFAULT_SLOT_GRID,
) -> DataFrame:
    """Rebuild the plan in ``output`` from the edited log; publish and return the ``changes``.

    If no plan exists yet, a baseline plan for the unedited log is published first.
    """
    store = Store(visits.sparkSession, output)

    def get_or_create_plan() -> DataFrame:
        return (
            plan_with_scorecard(visits, scorecard, output, grid)
            if store.is_empty()
            else store.read("schedule")
        )

    def build_new_plan() -> DataFrame:
        return _build_scorecard_plan(apply_edits(visits, edits), scorecard, grid)

    old_plan, new_plan = run_in_parallel(
        store.spark, [get_or_create_plan, build_new_plan]
    )
    with store.publish() as version:
        return version.write(
            "changes",
            diff_schedules(
                old_plan, write_schedule(version, new_plan, rebalance=False)
            ),
        )


def _train(visits: DataFrame) -> tuple[TrainingSet, LogisticModel]:
    dataset = TrainingSet.build(visits)
    return dataset, fit_balanced_logistic(dataset.train, dataset.space)


def _build_scorecard_plan(
    visits: DataFrame, scorecard: Scorecard, grid: SlotGrid
) -> DataFrame:
    plan = Planner(enrich_log(visits), scorecard, ["product"]).week(grid)
    return plan.select(
        "contact_id", "visit_id", "rep", "product", *SLOT_COLUMNS, "score", "p_success"
    )
