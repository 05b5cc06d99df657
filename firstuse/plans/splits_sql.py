"""DuckDB SQL equivalents of the splitting and weighting queries."""

from firstuse.plans.inputs_sql import FUNDING_RULES, LABELLED_USERS, expanding_folds_sql

TIME_SPLIT_SUMMARY = f"""
WITH users AS (
    SELECT *, max(signup_date) OVER () - signup_date AS age FROM ({LABELLED_USERS})
), splits(split_name, youngest, oldest) AS (
    VALUES ('total', 0, NULL), ('test', 0, 8), ('validation', 9, 22), ('train', 23, NULL),
           ('holdout', 0, 14), ('before_holdout', 15, NULL)
)
SELECT split_name, count(user_id) AS n, count(*) FILTER (label_activated_30d = 1) AS positives,
       avg(label_activated_30d) AS positive_rate,
       min(signup_date) AS date_min, max(signup_date) AS date_max
FROM splits LEFT JOIN users ON age BETWEEN youngest AND coalesce(oldest, age)
GROUP BY split_name"""

EXPANDING_EMBARGO_FOLDS = f"""
WITH training AS (FROM ({LABELLED_USERS}) WHERE NOT is_holdout)
SELECT user_id, row_pos, fold, train_end, is_validated FROM ({expanding_folds_sql("training", "user_id")})"""

PURGED_TIME_FOLDS = """
WITH instants AS (
    SELECT signup_ts, row_number() OVER (ORDER BY signup_ts) - 1 AS place, count(*) OVER () AS size
    FROM labelled_signups GROUP BY signup_ts
), folds AS (
    SELECT fold::INT AS fold, signup_ts AS val_start,
           lead(signup_ts) OVER (ORDER BY fold) AS val_end
    FROM instants JOIN range(5) numbers(fold) ON place = fold * (size - 1) // 5
), gapped AS (
    SELECT *, val_start - to_hours(24 * gap_days) AS cut
    FROM folds, (VALUES (0), (1), (7)) gaps(gap_days)
)
SELECT gap_days, fold, val_start, max(signup_ts) FILTER (signup_ts < cut) AS train_end,
       count(*) FILTER (signup_ts < cut) AS n_train,
       count(*) FILTER (signup_ts >= cut AND signup_ts < val_start) AS n_purged,
       count(*) FILTER (signup_ts >= val_start) AS n_val
FROM gapped JOIN labelled_signups ON signup_ts < coalesce(val_end, 'infinity')
GROUP BY ALL HAVING n_train > 0 AND n_val > 0"""

CLASS_BALANCE_WEIGHTS = f"""
SELECT user_id, label_activated_30d,
       count(*) OVER () / (count(DISTINCT label_activated_30d) OVER () * count(*) OVER own)
           AS balanced_weight,
       count(*) FILTER (label_activated_30d = 0) OVER () / count(*) OVER own AS ratio_weight
FROM ({LABELLED_USERS}) WINDOW own AS (PARTITION BY label_activated_30d)"""

FIRST_TX_CLASS_TARGETS = f"""
SELECT user_id, true_class AS tx_class, ['Cash_In', 'SPEI', 'P2P'][true_class + 1] AS tx_class_name,
       count(*) OVER own / count(*) OVER () AS class_share,
       count(*) OVER () / (count(DISTINCT true_class) OVER () * count(*) OVER own) AS class_weight
FROM labelled_signups JOIN ({FUNDING_RULES}) USING (first_tx_type)
WHERE label_activated_30d = 1 WINDOW own AS (PARTITION BY true_class)"""
