"""DuckDB reference SQL for the ingestion and publishing queries."""

from firstuse.plans.inputs_sql import LABELLED_USERS, PREDICTIONS, VALID_SCORES

_PARSE_DATE = (
    r"if(regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d'), try_cast({0} AS DATE), NULL)"
)
_PARSE_TIMESTAMP = r"""if(
    regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d([+-]\d\d:\d\d)?'),
    try_cast({0} || if(length({0}) = 19, '+00:00', '') AS TIMESTAMPTZ), NULL)"""
_PARSE_TEXT = "nullif({0}, '')"
_BATCH_TYPES = {
    "user_id": _PARSE_TEXT,
    "signup_ts": _PARSE_TIMESTAMP,
    "signup_date": _PARSE_DATE,
    "gender": _PARSE_TEXT,
    "user_type": _PARSE_TEXT,
    "channel_detail": _PARSE_TEXT,
    "birth_state": _PARSE_TEXT,
    "birth_date": _PARSE_DATE,
    "state_name": _PARSE_TEXT,
    "card_linked_date": _PARSE_DATE,
    "phone_conf_ts": _PARSE_TIMESTAMP,
    "email_conf_ts": _PARSE_TIMESTAMP,
    "has_loyalty": "CASE {0} WHEN '0' THEN 0 WHEN '1' THEN 1 END",
    "agent_note": _PARSE_TEXT,
}
_TYPED_COLUMNS = ", ".join(
    f"{template.format(name)} AS {name}" for name, template in _BATCH_TYPES.items()
)
_BAD_VALUE_COUNT = " + ".join(
    f"if(raw.{name} != '' AND typed.{name} IS NULL, 1, 0)" for name in _BATCH_TYPES
)

SCORING_BATCH_INGEST = f"""
SELECT typed.*, {_BAD_VALUE_COUNT} AS bad_values
FROM (SELECT line_id, {_TYPED_COLUMNS} FROM scoring_batch) typed JOIN scoring_batch raw USING (line_id)"""

SCORING_BATCH_QUALITY = f"""
WITH cells AS (
    SELECT unnest({list(_BATCH_TYPES)}) AS column_name,
           unnest([{", ".join(f"nullif(raw.{name}, '')" for name in _BATCH_TYPES)}]) AS given,
           unnest([{", ".join(f"typed.{name} IS NULL" for name in _BATCH_TYPES)}]) AS is_lost
    FROM ({SCORING_BATCH_INGEST}) typed JOIN scoring_batch raw USING (line_id)
), known(column_name, names) AS (
    VALUES ('gender', ['female', 'male']), ('user_type', ['HYBRID', 'DIGITAL', 'ANALOG']),
           ('channel_detail',
            ['ORGANIC', 'COLLABORATOR', 'POS', 'LOYALTY', 'DIGITAL_ORGANIC', 'DIGITAL'])
)
SELECT column_name, count(*) AS n_lines, n_lines - count(given) AS n_missing,
       count(given) FILTER (is_lost) AS n_invalid,
       count(given) FILTER (NOT list_contains(names, given)) AS n_unknown,
       1 - (n_missing + n_invalid + n_unknown) / n_lines AS usable_share
FROM cells LEFT JOIN known USING (column_name) GROUP BY column_name"""

SIGNUP_BACKFILL_READ = """
SELECT user_id, signup_ts, signup_date, gender, user_type, channel_detail, birth_state, birth_date,
       state_name
FROM labelled_signups WHERE year(signup_date) = 2024 AND month(signup_date) = 1"""

_AGE = "((signup_ts AT TIME ZONE 'UTC')::DATE - birth_date) / 365.25"

SERVING_FEATURE_ALIGNMENT = f"""
WITH fitted AS (
    SELECT quantile_cont({_AGE}, [0.25, 0.5, 0.75]) AS q
    FROM ({LABELLED_USERS}) WHERE NOT is_holdout
)
SELECT line_id, NULL::DOUBLE AS account_level, coalesce(has_loyalty, 0)::DOUBLE AS has_loyalty,
       (CASE gender WHEN 'female' THEN 1 WHEN 'male' THEN 0 END)::DOUBLE AS gender_bin,
       ({_AGE} - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1) AS age_years
FROM ({SCORING_BATCH_INGEST}), fitted"""

PREDICTION_RUN_FOLDERS = f"""
SELECT score_id, user_id, signup_date, score_w30, tx_type_reco, tx_type_reco_name, score_cash_in,
       score_spei, score_p2p, run_id, artifact_version, scored_at_utc
FROM ({PREDICTIONS})"""

PREDICTION_TABLE_APPEND = """
SELECT run_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (score_w30 BETWEEN 0 AND 1) AS n_scored,
       min(signup_date) AS first_signup, max(signup_date) AS last_signup
FROM score_log GROUP BY run_id"""

CURRENT_SCORE_UPSERT = f"""
SELECT DISTINCT ON (user_id) user_id, score_id, run_id, artifact_version, scored_at_utc, score_w30
FROM ({VALID_SCORES}) ORDER BY user_id, scored_at_utc DESC, score_id DESC"""

_WITH_VALID_SCORE = (
    f"SELECT *, if(score BETWEEN 0 AND 1, score, NULL) AS valid FROM ({PREDICTIONS})"
)

RUN_METADATA_SUMMARY = f"""
SELECT run_id, count(*) AS n_rows, count(*) FILTER (valid IS NULL) AS n_nulls,
       avg(valid) AS mean_score, quantile_cont(valid, 0.1) AS p10, quantile_cont(valid, 0.5) AS p50,
       quantile_cont(valid, 0.9) AS p90, avg((tx_type_reco = 0)::INT) AS share_cash_in,
       avg((tx_type_reco = 1)::INT) AS share_spei, avg((tx_type_reco = 2)::INT) AS share_p2p
FROM ({_WITH_VALID_SCORE}) GROUP BY run_id"""

STREAM_SCORE_MONITOR = f"""
SELECT artifact_version, date_trunc('week', signup_date)::DATE AS signup_week, count(*) AS n_rows,
       count(valid) AS n_scored, avg(valid) AS mean_score,
       count(valid) FILTER (y IN (0, 1)) AS n_labelled,
       avg(y) FILTER (y IN (0, 1) AND valid IS NOT NULL) AS positive_rate,
       avg((valid - y) ** 2) FILTER (y IN (0, 1)) AS brier
FROM ({_WITH_VALID_SCORE}) WHERE signup_date IS NOT NULL GROUP BY 1, 2"""
