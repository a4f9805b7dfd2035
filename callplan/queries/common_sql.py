"""Common table expressions shared by the DuckDB reference queries."""

IS_DOTTED_DATE = r"regexp_full_match(date_raw, '[0-9]{1,2}\.(0?[1-9]|1[0-2])\.[0-9]{4}') AND date_raw NOT LIKE '%0000'"

# First and last minute of the working day: the defaults, and the values observed in the ``parsed`` CTE.
DEFAULT_DAY_BOUNDS = "SELECT 480 AS lo, 1163 AS hi"
OBSERVED_DAY_BOUNDS = "SELECT min(minute_of_day) AS lo, max(minute_of_day) AS hi FROM parsed WHERE rep IS NOT NULL"

# The call log with NaN durations replaced by null.
VISITS_NAN_AS_NULL = """(
    SELECT * REPLACE (if(isnan(dial_sec), NULL, dial_sec) AS dial_sec, if(isnan(talk_sec), NULL, talk_sec) AS talk_sec)
    FROM visits)"""

# The call log after applying the latest change (upsert or delete) for each visit.
EDITED_VISITS_CTES = """
    winners AS (
        SELECT * FROM visit_changes
        QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY changed_at DESC, change_id DESC) = 1),
    edited AS (
        SELECT * EXCLUDE (logged_at), NULL::BIGINT AS change_id FROM visits ANTI JOIN winners USING (visit_id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (changed_at, withdrawn) FROM winners WHERE NOT withdrawn)"""


def calls(log: str = "visits") -> str:
    """Return the ``parsed``, ``clean`` and ``enriched`` CTEs for a call log table."""
    return f"""
    parsed AS (
        SELECT *, outcome IS NOT DISTINCT FROM 'Ulasildi' AS reached,
            CASE WHEN regexp_full_match(date_raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_raw NOT LIKE '0000%'
                 THEN try_cast(date_raw AS DATE)
                 WHEN {IS_DOTTED_DATE}
                 THEN make_date(split_part(date_raw, '.', 3)::INT, split_part(date_raw, '.', 2)::INT, 28)
            END AS visit_date,
            CASE WHEN regexp_full_match(time_raw, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 THEN time_raw[1:2]::INT * 60 + time_raw[4:5]::INT
            END AS minute_of_day
        FROM {log}),
    clean AS (
        SELECT *, dayname(visit_date) AS weekday FROM parsed
        WHERE COLUMNS('^(rep|contact_.*|specialty|product|outcome|visit_date|minute_of_day)$') IS NOT NULL),
    enriched AS (
        SELECT *, count(*) OVER same AS n_visits, count(*) FILTER (reached) OVER same AS n_reached,
            count(*) FILTER (reached) OVER same / count(*) OVER same AS success_rate
        FROM clean WINDOW same AS (PARTITION BY contact_name))"""


def score_ctes(log: str = "visits") -> str:
    """Return the CTEs from ``calls``, plus ``scored`` (both stored models) and ``rated`` (champion model only)."""
    return f"""{calls(log)},
    terms AS (UNPIVOT scorecard ON champion, challenger INTO NAME model_name VALUE weight),
    cards AS (SELECT model_name, map(list(term), list(weight)) AS w FROM terms GROUP BY model_name),
    based AS (
        SELECT enriched.*, model_name,
            coalesce(if(model_name = 'champion', champion, challenger), 0) + coalesce(w['intercept'], 0)
                + coalesce(w['specialty=' || specialty], 0) + coalesce(w['product=' || product], 0)
                + coalesce(w['n_visits'], 0) * n_visits
                + floor(coalesce(w['success_rate'], 0) * n_reached / n_visits)::BIGINT AS base,
            coalesce(w['weekday=' || weekday], 0) + coalesce(w['minute_of_day'], 0) * minute_of_day AS timing
        FROM enriched LEFT JOIN rep_weights USING (rep), cards),
    scored AS (SELECT *, base + timing AS score, {sigmoid("base + timing")} AS p_success FROM based),
    rated AS (SELECT * FROM scored WHERE model_name = 'champion')"""


def sigmoid(score: str) -> str:
    return f"1 / (1 + exp(-({score}) / 1e6))"


def weekday_name(day_index: str) -> str:
    """Return a SQL expression mapping a day index (0-6) to its weekday name; 2024-01-01 is a Monday."""
    return f"dayname(DATE '2024-01-01' + ({day_index})::INT)"


def slots(per_day: int = 200, working_day: str = DEFAULT_DAY_BOUNDS) -> str:
    """Return the ``grid`` and ``slots`` CTEs with the champion's ``gain`` per slot; must follow ``score_ctes``."""
    return f"""
    grid AS (
        SELECT range::INT AS slot_no, {weekday_name(f"range // {per_day}")} AS slot_weekday,
            lo * {per_day - 1} + (hi - lo) * (range % {per_day}) AS ticks,
            lo + (hi - lo) * (range % {per_day}) / {per_day - 1} AS slot_minute
        FROM ({working_day}), range({7 * per_day})),
    slots AS (
        SELECT grid.*, coalesce(w['weekday=' || slot_weekday], 0)
            + floor(coalesce(w['minute_of_day'], 0) * ticks / {per_day - 1})::BIGINT AS gain
        FROM grid, cards WHERE model_name = 'champion')"""


def schedule_ctes(
    log: str = "visits",
    per_day: int = 200,
    weeks: int = 1,
    seat_is_open: str = "true",
    may_call: str = "true",
    working_day: str = DEFAULT_DAY_BOUNDS,
) -> str:
    """Return the CTEs from ``score_ctes`` and ``slots``, plus the greedy ``schedule``; requires WITH RECURSIVE.

    Uses fixed-point iteration: pick a rep for each contact, allocate slots, and repeat until the assignment converges.
    """
    return f"""{score_ctes(log)}, {slots(per_day, working_day)},
    pairs AS (
        SELECT rep, contact_id, visit_id, product, base, p_success AS p_logged FROM rated WHERE {may_call}
        QUALIFY row_number() OVER (PARTITION BY rep, contact_id ORDER BY base DESC, visit_id) = 1),
    seats AS (
        SELECT *, row_number() OVER (PARTITION BY rep ORDER BY week_no, gain DESC, slot_no) - 1 AS ahead
        FROM (SELECT DISTINCT rep FROM pairs) AS reps, slots, range(1, {weeks + 1}) AS weeks(week_no)
        WHERE {seat_is_open}),
    guesses AS (
        SELECT visit_id, true AS won, 0::BIGINT AS ahead, true AS changed FROM pairs
        UNION ALL
        SELECT visit_id, wins, ahead, bool_or(wins <> won) OVER () FROM (
            SELECT visit_id, won, ahead, gain IS NOT NULL AND 1 = row_number() OVER (
                PARTITION BY contact_id ORDER BY week_no NULLS LAST, base + gain DESC, visit_id) AS wins
            FROM (
                SELECT pairs.*, won, count(*) FILTER (won) OVER (PARTITION BY rep ORDER BY base DESC, visit_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
                FROM guesses JOIN pairs USING (visit_id) WHERE changed)
            LEFT JOIN seats USING (rep, ahead))),
    schedule AS (
        SELECT *, base + gain AS score, {sigmoid("base + gain")} AS p_success
        FROM guesses JOIN pairs USING (visit_id) JOIN seats USING (rep, ahead) WHERE won AND NOT changed)"""


def matching_ctes(offer_filter: str = "true") -> str:
    """Return CTEs for the eligible ``offers`` and those ``accepted`` by greedy matching; requires WITH RECURSIVE.

    Each iteration accepts the remaining offers that rank first for both their contact and their (rep, slot) pair.
    """
    return f"""
    offers AS (
        SELECT *, row_number() OVER (ORDER BY score DESC, visit_id, slot_no) AS turn
        FROM (SELECT DISTINCT contact_id, visit_id, rep, slot_no, score FROM slot_offers
              WHERE COLUMNS(*) IS NOT NULL AND {offer_filter})),
    contest AS (
        SELECT *, false AS won FROM offers
        UNION ALL
        SELECT * FROM (
            SELECT * REPLACE (turn = min(turn) OVER (PARTITION BY contact_id)
                AND turn = min(turn) OVER (PARTITION BY rep, slot_no) AS won)
            FROM contest WHERE NOT won)
        QUALIFY won OR NOT (bool_or(won) OVER (PARTITION BY contact_id)
            OR bool_or(won) OVER (PARTITION BY rep, slot_no))),
    accepted AS (SELECT * FROM contest WHERE won)"""
