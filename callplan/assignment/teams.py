"""Group reps who share many contacts into one block, so a single task can resolve their conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, struct, xxhash64

from callplan.operators.components import connected_components, label_nodes
from callplan.operators.groups import Groups, left_join_lookup
from callplan.settings import TASK_ROWS
from callplan.sources.scratch import materialize

# Two reps are on the same team when at least 1 in N of the busier rep's rows is for a shared contact.
ROWS_PER_SHARED_ROW = 100


def team_blocks(df: DataFrame, contact_groups: Groups) -> DataFrame:
    """Return the ``load`` (row count) and ``block`` key for each ``rep`` in a materialized DataFrame.

    Teams that exceed the per-task row limit are split, but each rep's rows stay in a single block.
    """
    max_block_rows = TASK_ROWS.of(df.sparkSession)
    loads = materialize(df.groupBy("rep").agg(count("*").alias("load")))
    with_load = left_join_lookup(df.select("rep", "contact_id"), loads, "rep")
    edges = (
        contact_groups.totals(with_load, hub=F.max(struct("load", "rep")))
        .groupBy("rep", "hub")
        .count()
    )
    strong_edges = edges.filter(
        f"count * {ROWS_PER_SHARED_ROW} >= hub.load AND hub.load <= {max_block_rows}"
    )
    teams = connected_components(
        strong_edges.selectExpr("rep AS left", "hub.rep AS right")
    )

    reps = label_nodes(loads, "rep", teams)
    reps = Groups.of(reps, "component").totals(reps, team_load=F.sum("load"))
    salt = pmod(xxhash64("rep"), ceil(col("team_load") / max_block_rows))
    return materialize(
        reps.select("rep", "load", xxhash64("component", salt).alias("block"))
    )
