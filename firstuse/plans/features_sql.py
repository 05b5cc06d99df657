"""DuckDB reference SQL for the feature queries."""

from firstuse.plans.inputs_sql import LABELLED_USERS

_LOCAL_SIGNUPS = """
    SELECT *, signup_ts AT TIME ZONE 'America/Mexico_City' AS clock, clock::DATE AS local_day,
           if(activation_date_ever - signup_date BETWEEN 0 AND 30, 1, 0) AS activated
    FROM labelled_signups"""

SIGNUP_PROFILE_FEATURES = """
SELECT user_id,
       (list_position(['male', 'female'], gender) - 1)::INT AS gender_bin,
       (list_position(['HYBRID', 'DIGITAL', 'ANALOG'], user_type) - 1)::INT AS user_type_tri,
       (list_position(['ORGANIC', 'COLLABORATOR', 'POS', 'LOYALTY', 'DIGITAL_ORGANIC', 'DIGITAL'],
                      channel_detail) - 1)::INT AS channel_detail_code,
       coalesce(region_bucket, 0) AS birth_bucket,
       ((signup_ts AT TIME ZONE 'UTC')::DATE - birth_date) / 365.25 AS age_years,
       if(phone_conf_ts < signup_ts, 1, 0) AS phn_confir,
       if(email_conf_ts < signup_ts, 1, 0) AS email_confir,
       if(card_linked_date < (signup_ts AT TIME ZONE 'UTC'), 1, 0) AS card_linked_before_signup,
       if(card_linked_before_signup = 1,
          (signup_ts AT TIME ZONE 'UTC')::DATE - card_linked_date, NULL)::INT
           AS card_linked_lag_days
FROM labelled_signups
LEFT JOIN state_spellings ON spelling = upper(birth_state) AND kind IN ('code', 'birth')"""

SIGNUP_CALENDAR_FEATURES = f"""
WITH paydays AS (
    SELECT *, if(day(clock) <= 4, 1, 0) AS near_payday_1st,
           if(day(clock) BETWEEN 12 AND 18, 1, 0) AS near_payday_15,
           if(last_day(local_day) - local_day <= 3, 1, 0) AS near_payday_eom,
           strftime(signup_date, '%m%d') AS month_day
    FROM ({_LOCAL_SIGNUPS})
)
SELECT user_id, (isodow(clock) - 1)::INT AS signup_dow, week(clock)::INT AS signup_week,
       month(clock)::INT AS signup_month,
       CASE WHEN hour(clock) < 5 OR hour(clock) > 17 THEN 2 WHEN hour(clock) < 12 THEN 0 ELSE 1 END
           AS signup_daypart,
       (month_day IN ('0101', '0501', '0916', '1225')
        OR month_day = '1001' AND year(signup_date) >= 2024 AND year(signup_date) % 6 = 2
        OR isodow(signup_date) = 1 AND (month_day BETWEEN '0201' AND '0207'
                                        OR month_day BETWEEN '0315' AND '0321'
                                        OR month_day BETWEEN '1115' AND '1121'))::INT
           AS is_holiday_mx,
       greatest(near_payday_1st, near_payday_15, near_payday_eom) AS near_payday_any,
       near_payday_1st, near_payday_15, near_payday_eom
FROM paydays"""

HORIZON_CONTEXT_FEATURES = f"""
SELECT user_id, hour(clock)::INT AS signup_hour,
       CASE WHEN signup_hour < 12 THEN 'morning' WHEN signup_hour < 18 THEN 'afternoon'
            ELSE 'night' END AS daypart,
       (day(clock) BETWEEN 12 AND 18 OR last_day(local_day) - local_day <= 3)::INT AS near_payday_k,
       (local_day BETWEEN DATE '2024-05-15' AND DATE '2024-05-23')::INT AS event_spring,
       (local_day BETWEEN DATE '2024-11-15' AND DATE '2024-11-18')::INT AS event_autumn,
       floor((local_day - birth_date) / 365.25)::INT AS age_at_signup,
       CASE WHEN age_at_signup < 18 THEN NULL WHEN age_at_signup < 25 THEN '18-24'
            WHEN age_at_signup < 35 THEN '25-34' WHEN age_at_signup < 45 THEN '35-44'
            WHEN age_at_signup < 200 THEN '45+' END AS age_bucket,
       coalesce(channel_detail, 'None') || '__' || daypart AS x_channel_daypart,
       coalesce(channel_detail, 'None') || '__' || coalesce(state_name, 'None') AS x_channel_state,
       coalesce(age_bucket, 'nan') || '__' || coalesce(channel_detail, 'None') AS x_age_channel
FROM ({_LOCAL_SIGNUPS})"""

HORIZON_LABELS = """
SELECT user_id, (activation_date_ever - signup_date)::INT AS days_to_first,
       if(days_to_first = 0, 1, 0) AS y_w0, if(days_to_first = 1, 1, 0) AS y_w1,
       if(days_to_first BETWEEN 2 AND 7, 1, 0) AS y_w7,
       if(days_to_first BETWEEN 8 AND 30, 1, 0) AS y_w30,
       y_w0 + y_w1 + y_w7 AS y_cum7, y_cum7 + y_w30 AS y_cum30
FROM labelled_signups"""

AS_OF_ONBOARDING_FEATURES = """
WITH waits AS (
    SELECT *, (epoch_us(phone_conf_ts) - epoch_us(signup_ts)) / 3600000000 AS phone,
           (epoch_us(email_conf_ts) - epoch_us(signup_ts)) / 3600000000 AS email,
           (epoch_us(card_linked_date::TIMESTAMP AT TIME ZONE 'America/Mexico_City')
            - epoch_us(signup_ts)) / 3600000000 AS card,
           unnest([0, 1, 7]) AS k
    FROM labelled_signups
)
SELECT user_id, k, signup_ts + to_hours(24 * k) AS t_k,
       if(phone <= 24 * k, 1, 0) AS has_phone_confirm_by_k,
       if(email <= 24 * k, 1, 0) AS has_email_confirm_by_k,
       if(card <= 24 * k, 1, 0) AS card_linked_by_k,
       if(phone <= 24 * k, greatest(phone, 0), NULL) AS time_to_phone_confirm_k,
       if(email <= 24 * k, greatest(email, 0), NULL) AS time_to_email_confirm_k,
       if(card <= 24 * k, greatest(card, 0), NULL) AS time_to_card_link_k,
       if(loyalty_account_id IS NOT NULL OR has_loyalty = 1, 1, 0) AS loyalty_present_at_signup
FROM waits"""

_BASELINE = """
    coalesce(own.rate, everyone.rate, 0) AS baseline,
    CASE WHEN own.rate IS NOT NULL THEN 'state' WHEN everyone.rate IS NOT NULL THEN 'global'
         ELSE 'none' END AS basis"""

STATE_LAGGED_ACTIVATION_RATE = f"""
WITH users AS (
    SELECT *, date_trunc('month', clock)::DATE AS signup_month, last_day(local_day) + 1 AS following
    FROM ({_LOCAL_SIGNUPS})
), own AS (
    SELECT following AS signup_month, state_name, avg(activated) AS rate FROM users GROUP BY 1, 2
), everyone AS (
    SELECT following AS signup_month, avg(activated) AS rate FROM users GROUP BY 1
)
SELECT user_id, signup_month, {_BASELINE}
FROM users LEFT JOIN own USING (signup_month, state_name) LEFT JOIN everyone USING (signup_month)"""

STATE_MATURED_ACTIVATION_RATE = f"""
WITH users AS ({_LOCAL_SIGNUPS}), peers AS (
    SELECT days.signup_date, state_name, activated
    FROM (SELECT DISTINCT signup_date FROM users) days
    JOIN users ON last_day(users.signup_date) + 1 = date_trunc('month', days.signup_date)
              AND days.signup_date - users.signup_date > 30
), own AS (
    SELECT signup_date, state_name, avg(activated) AS rate, count(*) AS n FROM peers GROUP BY ALL
), everyone AS (
    SELECT signup_date, avg(activated) AS rate, count(*) AS n FROM peers GROUP BY ALL
)
SELECT user_id, {_BASELINE}, coalesce(own.n, everyone.n, 0) AS n_peers
FROM users LEFT JOIN own USING (signup_date, state_name) LEFT JOIN everyone USING (signup_date)"""

FEATURE_COLUMN_AUDIT = """
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM labelled_signups)
    ON COLUMNS(*) INTO NAME column_name VALUE n_filled
), varied AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM labelled_signups)
    ON COLUMNS(*) INTO NAME column_name VALUE n_distinct
)
SELECT *,
       CASE WHEN column_name IN ('user_id', 'loyalty_account_id') THEN 'id'
            WHEN column_name IN (
                     'label_activated_30d', 'is_active', 'account_level', 'user_type_identifier')
                 OR regexp_matches('_' || column_name || '_',
                                   '_(activation|first_tx|latest_tx|tx_30d|days_to_first)_')
            THEN 'leak'
            WHEN n_filled = 0 THEN 'empty' ELSE 'usable' END AS verdict
FROM filled JOIN varied USING (column_name)"""

LABEL_CORRELATION_SCREEN = f"""
WITH candidates AS (
    SELECT label_activated_30d AS y, coalesce(account_level, 0) AS account_level,
           coalesce(has_loyalty, 0) AS has_loyalty, if(is_active, 1, 0) AS is_active,
           coalesce(latest_tx_date - activation_date_ever + 1, 0) AS lifespan_days,
           coalesce(DATE '2025-01-31' - latest_tx_date, 0) AS days_since_last,
           CASE gender WHEN 'female' THEN 1 WHEN 'male' THEN 0 ELSE -999 END AS gender_bin,
           coalesce((signup_date - birth_date) / 365.25, -999) AS age_years,
           if(card_linked_date <= signup_date, signup_date - card_linked_date, -999)
               AS card_lag_days
    FROM ({LABELLED_USERS})
), correlations AS (
    SELECT feature, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM (UNPIVOT candidates ON COLUMNS(* EXCLUDE y) INTO NAME feature VALUE x) GROUP BY feature
)
SELECT *, coalesce(abs(correlation) > 0.5, false) AS is_suspect,
       (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature))::INT AS corr_rank
FROM correlations"""

NUMERIC_IMPUTE_STANDARDISE = """
WITH features AS (
    SELECT user_id, unnest(['account_level', 'age_days', 'card_lag_days']) AS feature,
           unnest([account_level, signup_date - birth_date, card_linked_date - signup_date])::DOUBLE
               AS x
    FROM labelled_signups
), filled AS (
    SELECT user_id, feature, x IS NULL AS was_missing, coalesce(x, middle) AS imputed
    FROM features
    JOIN (SELECT feature, median(x) AS middle FROM features GROUP BY 1) USING (feature)
    WHERE middle IS NOT NULL
)
SELECT *, (imputed - avg(imputed) OVER w) / coalesce(nullif(stddev_pop(imputed) OVER w, 0), 1)
           AS standardised
FROM filled WINDOW w AS (PARTITION BY feature)"""

_CATEGORIES = ("gender", "user_type", "channel_detail", "state_name", "birth_state")

RARE_CATEGORY_ENCODING = f"""
WITH cells AS (
    SELECT user_id, unnest({list(_CATEGORIES)}) AS category, unnest([{", ".join(_CATEGORIES)}]) AS x
    FROM labelled_signups
), fills AS (
    SELECT DISTINCT ON (category) category, x AS fill FROM cells WHERE x IS NOT NULL
    GROUP BY category, x ORDER BY category, count(*) DESC, x
), filled AS (
    SELECT user_id, category, coalesce(x, fill) AS x FROM cells LEFT JOIN fills USING (category)
), counted AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY category, x)
              >= count(*) OVER (PARTITION BY category) AS is_frequent
    FROM filled
), slots AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY category ORDER BY if(is_frequent, x, NULL) NULLS LAST) - 1 AS slot
    FROM counted
)
SELECT user_id, {
    ", ".join(
        f"(max(slot) FILTER (category = '{name}' AND x IS NOT NULL))::INT AS {name}_slot"
        for name in _CATEGORIES
    )
}
FROM slots GROUP BY user_id"""
