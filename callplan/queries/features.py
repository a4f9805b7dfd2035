"""Queries that derive, encode and scale model features, and split and balance the training data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callplan.models.training import materialize_labelled_features
from callplan.operators import encoding, history, sampling
from callplan.plans import features
from callplan.queries import common_sql as sql
from callplan.queries.inputs import (
    load_clean_calls,
    load_enriched_calls,
    load_grouped_calls,
    resolve_output_folder,
    read_raw_visits,
)
from callplan.sources.scratch import materialize
from callplan.sources.tables import read_table

ENCODING_CTES = f"""{sql.calls()},
    blocks AS (
        SELECT unnest([0, 1, 2, 3]) AS block, unnest(['rep', 'specialty', 'product', 'weekday']) AS feature,
            unnest([rep, specialty, product, weekday]) AS category
        FROM clean),
    levels AS (
        SELECT feature, category, (row_number() OVER (ORDER BY block, category) - 1)::INT AS position,
            count(*) AS n_visits
        FROM blocks GROUP BY block, feature, category),
    fitted AS (
        SELECT (SELECT map(list(feature || '=' || category), list(position)) FROM levels) AS place,
            (SELECT count(*)::INT FROM levels) AS n_levels, count(DISTINCT rep) AS n_reps,
            coalesce(nullif(stddev_pop(minute_of_day), 0), 1) AS minute_unit,
            coalesce(nullif(stddev_pop(n_visits), 0), 1) AS visits_unit,
            coalesce(nullif(stddev_pop(success_rate), 0), 1) AS rate_unit
        FROM enriched)"""

ONE_HOT_INDICES = """[place['rep=' || rep], place['specialty=' || specialty], place['product=' || product],
    place['weekday=' || weekday]]"""


def enrich_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table: every clean call with its contact's call count and success rate."""
    return features.build_feature_table(
        read_raw_visits(spark, data_dir), resolve_output_folder(spark, output)
    )


ENRICH_VISITS_SQL = f"""
    WITH {sql.calls()}
    SELECT visit_id, rep, contact_id, contact_name, specialty, product, weekday, minute_of_day, reached,
        n_visits, n_reached, success_rate
    FROM enriched"""


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode the contact name of each clean call."""
    return history.count_encode(*load_grouped_calls(spark, data_dir)).select(
        "visit_id", "contact_name", "n_visits"
    )


COUNT_ENCODE_SQL = (
    f"WITH {sql.calls()} SELECT visit_id, contact_name, n_visits FROM enriched"
)


def success_rate_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the contact name of each clean call as that contact's success rate."""
    return load_enriched_calls(spark, data_dir).select(
        "visit_id", "contact_name", "success_rate"
    )


SUCCESS_RATE_ENCODE_SQL = (
    f"WITH {sql.calls()} SELECT visit_id, contact_name, success_rate FROM enriched"
)


def holdout_success_rate(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 4, 1)
) -> DataFrame:
    """Fit contact statistics only on calls before ``cutoff`` to prevent target leakage from later outcomes."""
    calls, contact_groups = load_grouped_calls(spark, data_dir)
    flagged_calls = calls.withColumn("held_out", col("visit_date") >= cutoff)
    enriched = history.with_fitted_contact_stats(
        flagged_calls, contact_groups, fitting=~col("held_out")
    )
    return enriched.select("visit_id", "held_out", "n_visits", "success_rate")


HOLDOUT_SUCCESS_RATE_SQL = f"""
    WITH {sql.calls()},
    marked AS (
        SELECT *, visit_date >= DATE '2023-04-01' AS held_out, if(held_out, NULL, reached::DOUBLE) AS hit FROM clean)
    SELECT visit_id, held_out, count(hit) OVER same AS n_visits,
        coalesce(avg(hit) OVER same, avg(hit) OVER ()) AS success_rate
    FROM marked WINDOW same AS (PARTITION BY contact_name)"""


def prior_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time contact history for each clean call, excluding the call itself."""
    return history.compute_prior_history(*load_grouped_calls(spark, data_dir))


PRIOR_HISTORY_FEATURES_SQL = f"""
    WITH {sql.calls()}
    SELECT visit_id, count(*) OVER earlier AS prior_visits, count(*) FILTER (reached) OVER earlier AS prior_reached,
        prior_reached / nullif(prior_visits, 0) AS prior_rate,
        (visit_date - lag(visit_date) OVER earlier)::INT AS days_since_last
    FROM clean WINDOW earlier AS (PARTITION BY contact_name ORDER BY visit_date, time_raw, visit_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two extra features for an underperforming model: the month and the rep's success rate."""
    extended = history.extended_features(*load_grouped_calls(spark, data_dir, "rep"))
    return extended.select(
        "visit_id",
        "month_no",
        "rep_visits",
        "rep_success_rate",
        "rep_rate_without_self",
    )


EXTENDED_FEATURES_SQL = f"""
    WITH {sql.calls()},
    reps AS (SELECT rep, count(*) AS rep_visits, count(*) FILTER (reached) AS hits FROM clean GROUP BY rep)
    SELECT visit_id, month(visit_date)::INT AS month_no, rep_visits, hits / rep_visits AS rep_success_rate,
        (hits - reached::INT) / nullif(rep_visits - 1, 0) AS rep_rate_without_self
    FROM clean JOIN reps USING (rep)"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven model features for each clean call."""
    return encoding.select_features(load_enriched_calls(spark, data_dir), "visit_id")


SELECT_FEATURES_SQL = f"""
    WITH {sql.calls()}
    SELECT visit_id, rep, specialty, product, weekday, minute_of_day, n_visits, success_rate FROM enriched"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean call 1 if it reached the contact and 0 otherwise."""
    return encoding.with_label(load_clean_calls(spark, data_dir)).select(
        "visit_id", "label"
    )


LABEL_ENCODE_SQL = (
    f"WITH {sql.calls()} SELECT visit_id, reached::INT AS label FROM clean"
)


def one_hot_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each rep, specialty, product and weekday to its feature vector index and save the mapping."""
    return features.fit_levels(
        read_raw_visits(spark, data_dir), resolve_output_folder(spark, output)
    )


ONE_HOT_LEVELS_SQL = f"WITH {ENCODING_CTES} SELECT * FROM levels"


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four nonzero indices of each clean call's one-hot vector."""
    calls = load_clean_calls(spark, data_dir)
    return encoding.Levels.fit(calls).encode(calls).select("visit_id", "hot_positions")


ONE_HOT_ENCODE_SQL = f"WITH {ENCODING_CTES} SELECT visit_id, {ONE_HOT_INDICES} AS hot_positions FROM clean, fitted"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and unscaled sparse feature vector for each clean call."""
    calls = materialize_labelled_features(read_raw_visits(spark, data_dir))
    levels = encoding.Levels.fit(calls)
    vectors = levels.assemble(levels.encode(calls), list(encoding.NUMERIC_FEATURES))
    return vectors.select(
        "visit_id", "label", lit(levels.width).alias("width"), "positions", "entries"
    )


ASSEMBLE_FEATURES_SQL = f"""
    WITH {ENCODING_CTES}
    SELECT visit_id, reached::INT AS label, n_levels + 3 AS width,
        {ONE_HOT_INDICES} || [n_levels, n_levels + 1, n_levels + 2] AS positions,
        [1, 1, 1, 1, minute_of_day, n_visits, success_rate] AS entries
    FROM enriched, fitted"""


def scale_numeric(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale the three numeric features to unit standard deviation without centring, and save the divisors."""
    return features.scale_numbers(
        read_raw_visits(spark, data_dir), resolve_output_folder(spark, output)
    )


SCALE_NUMERIC_SQL = f"""
    WITH {ENCODING_CTES}
    SELECT visit_id, minute_of_day / minute_unit AS minute_scaled, n_visits / visits_unit AS visits_scaled,
        success_rate / rate_unit AS rate_scaled
    FROM enriched, fitted"""


def densify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and dense features as 32-bit floats, keeping the rep as an index due to its high cardinality."""
    calls = materialize_labelled_features(read_raw_visits(spark, data_dir))
    feature_space = encoding.FeatureSpace.fit(calls)
    dense = feature_space.levels.densify(feature_space.apply(calls))
    return dense.select(
        "visit_id", col("label").cast("float"), "rep_position", "features"
    )


DENSIFY_FEATURES_SQL = f"""
    WITH {ENCODING_CTES}, placed AS (SELECT * EXCLUDE (place), {ONE_HOT_INDICES} AS hot FROM enriched, fitted)
    SELECT visit_id, reached::INT::FLOAT AS label, hot[1] AS rep_position,
        ([list_contains(hot, i)::INT FOR i IN range(n_reps, n_levels)]
            || [minute_of_day / minute_unit, n_visits / visits_unit, success_rate / rate_unit])::FLOAT[] AS features
    FROM placed"""


def apply_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an encoding on the log and save it, then load it to encode the bookings and flag unseen categories."""
    output_dir = resolve_output_folder(spark, output)
    features.fit_encoding(read_raw_visits(spark, data_dir), f"{output_dir}/encoding")
    bookings = read_table(spark, data_dir, "bookings")
    return features.apply_encoding(
        bookings, f"{output_dir}/encoding", f"{output_dir}/bookings"
    )


APPLY_FEATURES_SQL = f"""
    WITH {ENCODING_CTES},
    planned AS (
        SELECT *, {sql.weekday_name("slot_no // 200")} AS weekday FROM bookings
        LEFT JOIN (SELECT DISTINCT contact_name, n_visits, success_rate FROM enriched) USING (contact_name)),
    placed AS (SELECT * EXCLUDE (place), {ONE_HOT_INDICES} AS hot FROM planned, fitted)
    SELECT booking_id,
        CASE WHEN rep || contact_name || specialty || product || slot_no IS NULL OR slot_no NOT BETWEEN 0 AND 1399
             THEN 'incomplete' WHEN list_count(hot) < 4 THEN 'unseen' ELSE 'ok' END AS status,
        if(status = 'ok', hot, NULL) AS hot_positions,
        if(status = 'ok', (480 + 683 * (slot_no % 200) / 199) / minute_unit, NULL) AS minute_scaled,
        if(status = 'ok', coalesce(n_visits, 0) / visits_unit, NULL) AS visits_scaled,
        if(status = 'ok', coalesce(success_rate, 0) / rate_unit, NULL) AS rate_scaled
    FROM placed"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign exactly 10% of the clean calls to the test set, stratified by label."""
    return sampling.stratified_split(materialize(label_encode(spark, data_dir)))


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the minority class and an equal-sized random sample of the majority class as ``kept``."""
    labels = materialize(label_encode(spark, data_dir))
    return labels.withColumn("kept", sampling.build_undersampling_mask(labels))


def build_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the log as encoded, labelled and scaled training and test sets."""
    return features.build_training_set(
        read_raw_visits(spark, data_dir), resolve_output_folder(spark, output)
    )
