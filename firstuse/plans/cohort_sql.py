"""DuckDB reference SQL for the cohort queries."""

_COHORT = """
WITH accounts AS (
    SELECT *, user_identifier AS user_id, created_account_date AS signup_ts,
           (created_account_date AT TIME ZONE 'America/Mexico_City')::DATE AS signup_date,
           phone_confirmation_date AT TIME ZONE 'America/Mexico_City' AS phone,
           email_confirmation_date AT TIME ZONE 'America/Mexico_City' AS email
    FROM dim_user
), profiles AS (
    SELECT user_id, signup_date, signup_ts, user_type_identifier, channel_user_identifier,
           account_level, state_name, gender_type AS gender, user_type_detail AS user_type,
           channel_detail, (birth_date AT TIME ZONE 'America/Mexico_City')::DATE AS birth_date,
           birth_state, card_linked_date, is_active,
           (phone IS NOT NULL)::INT AS phn_confir, (email IS NOT NULL)::INT AS email_confir,
           if(phone < signup_ts, NULL, phone) AS phone_conf_ts,
           if(email < signup_ts, NULL, email) AS email_conf_ts,
           if(phone < signup_ts + INTERVAL 168 HOUR, 1, 0) AS phn_confir_d7,
           if(email < signup_ts + INTERVAL 168 HOUR, 1, 0) AS email_confir_d7,
           phn_confir_d7 * email_confir_d7 AS both_confir_d7
    FROM accounts
    LEFT JOIN dim_gender USING (gender_identifier)
    LEFT JOIN dim_user_channel USING (channel_user_identifier)
    LEFT JOIN dim_user_type USING (user_type_identifier)
    WHERE signup_date >= DATE '2025-01-01' AND signup_date < DATE '2025-10-22'
), transactions AS (
    SELECT transaction_identifier AS tx_id, user_id, transaction_date AS tx_ts,
           (transaction_date AT TIME ZONE 'America/Mexico_City')::DATE AS tx_date,
           transaction_type AS tx_type, transaction_amount AS cents,
           tx_date >= signup_date AND tx_date < signup_date + 30 AS is_early
    FROM fact_transaction
    JOIN profiles ON user_id = user_identifier
    JOIN dim_transaction_type USING (transaction_type_identifier)
    WHERE tx_date >= DATE '2025-01-01' AND tx_date < DATE '2025-11-22'
      AND NOT coalesce(is_reversed_flag, false)
      AND transaction_type IN (
          SELECT transaction_type FROM tx_type_rules WHERE rule_set = 'activation')
    QUALIFY row_number() OVER (
        PARTITION BY tx_id ORDER BY tx_ts, cents NULLS LAST, user_id, tx_type) = 1
)"""

_CHANNEL = """
    CASE WHEN contains(first_tx_type, 'P2P') THEN 'P2P'
         WHEN contains(first_tx_type, 'QR') THEN 'QR'
         WHEN regexp_matches(first_tx_type, 'SPEI|TRANSFER') THEN 'SPEI/Transfer'
         WHEN contains(first_tx_type, 'CASH_IN_AT_STORE') THEN 'CashIn_Store'
         WHEN contains(first_tx_type, 'CARD') THEN 'Card' ELSE 'Other' END"""

COHORT_USER_PROFILES = f"{_COHORT} SELECT * FROM profiles"

QUALIFYING_TRANSACTIONS = f"""{_COHORT}
SELECT tx_id, user_id, tx_date, tx_type, cents / 100 AS tx_amount FROM transactions"""

DAILY_USER_ACTIVITY = f"""{_COHORT}
SELECT user_id, tx_date, tx_type, count(*) AS tx_count, sum(cents) / 100 AS tx_amount
FROM transactions GROUP BY ALL"""

ACTIVATION_COHORT_BUILD = f"""{_COHORT}, activity AS (
    SELECT user_id, min(tx_date) AS activation_date_ever, max(tx_date) AS latest_tx_date,
           min(tx_date) FILTER (is_early) AS activation_date_30d,
           nullif(count(*) FILTER (is_early), 0) AS tx_30d_count,
           sum(cents) FILTER (is_early) / 100 AS tx_30d_amount,
           min(tx_type) FILTER (day_of_use = 0) AS first_tx_type,
           sum(cents) FILTER (day_of_use = 0) / 100 AS first_tx_amount,
           count(*) FILTER (day_of_use < 30) AS tx_30d_from_activation
    FROM (SELECT *, tx_date - min(tx_date) OVER (PARTITION BY user_id) AS day_of_use
          FROM transactions)
    GROUP BY user_id
), loyalty AS (
    SELECT user_id, min(account_id) AS loyalty_account_id FROM loyalty_users GROUP BY user_id
)
SELECT profiles.*, loyalty_account_id, (loyalty_account_id IS NOT NULL)::INT AS has_loyalty,
       activation_date_ever, activation_date_30d,
       if(tx_30d_count >= 1, 1, 0) AS label_activated_30d, tx_30d_count, tx_30d_amount,
       if(tx_30d_count >= 5, 1, 0) AS label_5tx_30d, first_tx_type, first_tx_amount,
       {_CHANNEL} AS activation_channel, latest_tx_date,
       (latest_tx_date - activation_date_ever + 1)::INT AS lifespan_days,
       (DATE '2025-11-21' - latest_tx_date)::INT AS days_since_last, tx_30d_from_activation,
       (activation_date_ever - signup_date)::INT AS days_to_first_activation
FROM profiles LEFT JOIN activity USING (user_id) LEFT JOIN loyalty USING (user_id)"""

ACTIVATION_FUNNEL = f"""{_COHORT}, early AS (
    SELECT user_id, count(*) AS uses, min(tx_date) AS first_day
    FROM transactions WHERE is_early GROUP BY user_id
)
SELECT date_trunc('month', signup_date)::DATE AS signup_month,
       coalesce(channel_detail, 'None') AS channel_detail, count(*) AS signups,
       count(*) FILTER (phn_confir + email_confir = 2) AS both_confirmed,
       count(uses) AS activated_30d, count(*) FILTER (uses >= 5) AS five_tx_30d,
       count(uses) / count(*) AS activation_rate,
       quantile_cont(first_day - signup_date, 0.5) AS median_days
FROM profiles LEFT JOIN early USING (user_id) GROUP BY 1, 2"""

ACTIVATION_TIMING_CURVE = f"""{_COHORT}, waits AS (
    SELECT coalesce(channel_detail, 'None') AS channel_detail,
           min(tx_date - signup_date) FILTER (is_early) AS waited
    FROM profiles LEFT JOIN transactions USING (user_id) GROUP BY user_id, 1
)
SELECT channel_detail, nth::INT AS day, count(*) FILTER (waited = nth) AS activated,
       count(*) AS signups, count(*) FILTER (waited <= nth) / signups AS cumulative_rate,
       activated / nullif(count(*) FILTER (waited >= nth OR waited IS NULL), 0) AS hazard
FROM waits, range(30) days(nth) GROUP BY channel_detail, nth"""

ACTIVATION_CHANNEL_MIX = f"""{_COHORT}, firsts AS (
    SELECT DISTINCT ON (user_id) user_id, tx_type AS first_tx_type
    FROM transactions ORDER BY user_id, tx_ts, tx_id
), mix AS (
    SELECT date_trunc('month', signup_date)::DATE AS signup_month,
           {_CHANNEL} AS activation_channel,
           count(*) AS n_users, count(first_tx_type) AS n_transacting
    FROM profiles LEFT JOIN firsts USING (user_id) GROUP BY 1, 2
)
SELECT *, n_users / sum(n_users) OVER (PARTITION BY signup_month) AS user_share FROM mix"""

HORIZON_LABELS_FROM_LEDGER = f"""{_COHORT}, firsts AS (
    SELECT user_id, min(tx_ts) AS first_tx_ts FROM transactions GROUP BY user_id
)
SELECT user_id, first_tx_ts,
       (epoch_us(first_tx_ts) - epoch_us(signup_ts)) / 3600000000 AS delta_hours,
       if(delta_hours BETWEEN 0 AND 1, 1, 0) AS y_w0,
       if(delta_hours > 1 AND delta_hours <= 24, 1, 0) AS y_w1,
       if(delta_hours > 24 AND delta_hours <= 168, 1, 0) AS y_w7,
       if(delta_hours > 168 AND delta_hours <= 720, 1, 0) AS y_w30,
       y_w0 + y_w1 + y_w7 AS y_cum7, y_cum7 + y_w30 AS y_cum30
FROM profiles LEFT JOIN firsts USING (user_id)"""

TX_RULE_AUDIT = """
WITH entries AS (
    SELECT rule_set, transaction_type, count(*) AS n_entries,
           last(tx_class ORDER BY rule_id) AS tx_class, count(DISTINCT tx_class) > 1 AS has_conflict
    FROM tx_type_rules GROUP BY ALL
)
SELECT entries.*, count(transaction_type_identifier) > 0 AS is_known,
       count(DISTINCT transaction_identifier) AS n_transactions,
       count(DISTINCT user_identifier) AS n_users
FROM entries
LEFT JOIN dim_transaction_type USING (transaction_type)
LEFT JOIN fact_transaction USING (transaction_type_identifier)
GROUP BY ALL"""

TX_CLASS_REMAP_IMPACT = """
WITH classes AS (
    SELECT transaction_type AS first_tx_type,
           last(tx_class ORDER BY rule_id) FILTER (rule_set = 'broad') AS broad,
           last(tx_class ORDER BY rule_id) FILTER (rule_set = 'funding') AS funding
    FROM tx_type_rules GROUP BY 1
)
SELECT coalesce(broad, -1) AS old_class, coalesce(funding, -1) AS new_class, count(*) AS n_users,
       count(DISTINCT first_tx_type) AS n_types, count(*) / sum(count(*)) OVER () AS user_share
FROM labelled_signups LEFT JOIN classes USING (first_tx_type)
WHERE label_activated_30d = 1 GROUP BY 1, 2"""

_FIRST_LOAD = _COHORT.replace(
    "FROM fact_transaction",
    "FROM (FROM fact_transaction WHERE loaded_at < TIMESTAMPTZ '2025-10-01 00:00:00+00')",
)

COHORT_INCREMENTAL_REFRESH = f"""
SELECT user_id, tx_30d_count, tx_30d_amount, (tx_30d_count >= 1)::INT AS label_activated_30d,
       (tx_30d_count >= 5)::INT AS label_5tx_30d, latest_tx_date, count_before,
       (tx_30d_count >= 1) != (count_before >= 1) OR (tx_30d_count >= 5) != (count_before >= 5)
           AS labels_changed
FROM ({_COHORT}
    SELECT user_id, count(*) FILTER (is_early) AS tx_30d_count,
           sum(cents) FILTER (is_early) / 100 AS tx_30d_amount, max(tx_date) AS latest_tx_date
    FROM profiles LEFT JOIN transactions USING (user_id) GROUP BY user_id)
JOIN ({_FIRST_LOAD}
    SELECT user_id, count(*) FILTER (is_early) AS count_before
    FROM profiles LEFT JOIN transactions USING (user_id) GROUP BY user_id)
USING (user_id)"""

STREAM_ACTIVATION_LABELS = f"""{_COHORT}
SELECT user_id, min(tx_date) AS activation_date_30d, count(*) AS tx_30d_count,
       sum(cents) / 100 AS tx_30d_amount, (count(*) >= 5)::INT AS label_5tx_30d
FROM transactions WHERE is_early GROUP BY user_id"""

STREAM_DAILY_ACTIVITY = f"""{_COHORT}
SELECT tx_date, tx_type, count(*) AS tx_count, sum(cents) / 100 AS tx_amount,
       count(*) FILTER (is_early) AS new_user_tx_count
FROM transactions GROUP BY ALL"""
