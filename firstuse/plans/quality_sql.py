"""DuckDB reference SQL for the score quality queries."""

from firstuse.plans.inputs_sql import (
    FUNDING_RULES,
    HORIZON_SCORES,
    LABELLED_SCORES,
    PREDICTIONS,
    SCORES_BY_PERIOD,
    expanding_folds_sql,
    share,
)

# _METRICS and _LIFTS both expect a relation ``scored`` with the columns grp, score and y.
_METRICS = """
    SELECT grp, count(*) AS n, count(*) FILTER (y = 1) AS positives,
           avg(precision_here) FILTER (y = 1) AS ap,
           (avg(mid_rank) FILTER (y = 1) - (positives + 1) / 2) / nullif(n - positives, 0) AS auc,
           avg((score - y) ** 2) AS brier
    FROM (SELECT *, avg(y) OVER (PARTITION BY grp ORDER BY score DESC) AS precision_here,
                 (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
          FROM scored WINDOW rising AS (PARTITION BY grp ORDER BY score))
    GROUP BY grp"""

_LIFT = "avg(y) FILTER (place <= greatest(1, size * {0} // 100)) / nullif(avg(y), 0) AS lift_{0}"
_LIFTS = f"""
    SELECT grp, {", ".join(map(_LIFT.format, (1, 2, 5, 10)))}
    FROM (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY score DESC, score_id) AS place,
                 count(*) OVER (PARTITION BY grp) AS size
          FROM scored)
    GROUP BY grp"""

SCORE_METRIC_SUITE = f"""
WITH scored AS (SELECT *, unnest([artifact_version, 'ALL']) AS grp FROM ({LABELLED_SCORES}))
SELECT * RENAME (grp AS artifact_version) FROM (FROM ({_METRICS}) JOIN ({_LIFTS}) USING (grp))"""

PR_ROC_CURVE = f"""
SELECT DISTINCT score AS threshold,
       count(*) FILTER (y = 1) OVER falling AS tp, count(*) FILTER (y = 0) OVER falling AS fp,
       tp / (tp + fp) AS precision_rate, tp / nullif(sum(y) OVER (), 0) AS recall_rate,
       fp / nullif(sum(1 - y) OVER (), 0) AS fpr
FROM ({LABELLED_SCORES}) WINDOW falling AS (ORDER BY score DESC)"""

GAINS_LIFT_CURVE = f"""
SELECT target_class, row_number() OVER nearest AS row_pos, score_id,
       count(*) FILTER (y = target_class) OVER nearest AS hits,
       row_pos / count(*) OVER whole AS population_share,
       {share("hits", "count(*) FILTER (y = target_class) OVER whole")} AS gain,
       gain / population_share AS lift
FROM (SELECT *, unnest([0, 1]) AS target_class FROM ({LABELLED_SCORES}))
WINDOW whole AS (PARTITION BY target_class),
       nearest AS (whole ORDER BY if(target_class = 1, -score, score), score_id)"""

BUDGET_CURVE = f"""
WITH placed AS (
    SELECT score, y, row_number() OVER (ORDER BY score DESC, score_id) AS place,
           count(*) OVER () AS n, sum(y) OVER () AS positives
    FROM ({LABELLED_SCORES})
)
SELECT pct::INT AS budget_pct, count(*) AS k, count(*) FILTER (y = 1) AS tp,
       min(score) AS cut_score,
       tp / k AS precision_rate, {share("tp", "positives")} AS recall_rate,
       precision_rate / nullif(positives / n, 0) AS lift
FROM placed JOIN range(1, 21) budgets(pct) ON place <= greatest(1, n * pct // 100)
GROUP BY pct, n, positives"""

SPLIT_METRIC_COMPARISON = f"""
WITH scored AS (SELECT *, split_name AS grp FROM ({SCORES_BY_PERIOD})), measured AS (
    UNPIVOT (FROM ({_METRICS}) JOIN ({_LIFTS}) USING (grp))
    ON ap, auc, brier, lift_1, lift_5, lift_10 INTO NAME metric VALUE x
)
SELECT metric, max(x) FILTER (grp = 'train') AS train_value,
       max(x) FILTER (grp = 'validation') AS validation_value,
       max(x) FILTER (grp = 'test') AS test_value, test_value - train_value AS test_delta,
       -100 * test_delta / nullif(train_value, 0) AS test_drop_pct,
       CASE WHEN metric != 'ap' OR test_drop_pct IS NULL THEN NULL
            WHEN abs(test_drop_pct) < 10 THEN 'excellent'
            WHEN abs(test_drop_pct) < 20 THEN 'good' ELSE 'review' END AS verdict
FROM (SELECT unnest(['ap', 'auc', 'brier', 'lift_1', 'lift_5', 'lift_10']) AS metric)
LEFT JOIN measured USING (metric) GROUP BY metric"""

FOLD_STABILITY = f"""
WITH dated AS ({SCORES_BY_PERIOD}),
     scored AS (SELECT *, fold AS grp FROM ({expanding_folds_sql("dated", "score_id")}) WHERE is_validated)
SELECT grp AS fold, n AS n_val, ap, auc, brier,
       avg(ap) OVER () AS ap_mean, stddev_samp(ap) OVER () AS ap_std,
       avg(auc) OVER () AS auc_mean, stddev_samp(auc) OVER () AS auc_std
FROM ({_METRICS})"""

HORIZON_METRIC_SUMMARY = f"""
WITH scored AS (SELECT *, [horizon, artifact_version] AS grp FROM ({HORIZON_SCORES}))
SELECT grp[1] AS horizon, grp[2] AS artifact_version, n, positives, ap, auc, brier,
       (row_number() OVER (PARTITION BY grp[1] ORDER BY ap DESC NULLS LAST, grp[2]))::INT
           AS model_rank
FROM ({_METRICS})"""

_LABELLED_RECOMMENDATIONS_CTE = f"""
WITH judged AS (
    SELECT score_id, true_class, tx_type_reco AS predicted_class
    FROM ({PREDICTIONS}) JOIN ({FUNDING_RULES}) USING (first_tx_type)
    WHERE y = 1 AND tx_type_reco IS NOT NULL
), classes(number, class_name) AS (VALUES (0, 'Cash_In'), (1, 'SPEI'), (2, 'P2P'))"""

TX_TYPE_CONFUSION = f"""{_LABELLED_RECOMMENDATIONS_CTE}, cells AS (
    SELECT true_class, predicted_class, count(score_id) AS n
    FROM (SELECT a.number AS true_class, b.number AS predicted_class FROM classes a, classes b)
    LEFT JOIN judged USING (true_class, predicted_class) GROUP BY ALL
)
SELECT *, {share("n", "sum(n) OVER (PARTITION BY true_class)")} AS row_share,
       (SELECT avg((true_class = predicted_class)::INT) FROM judged) AS accuracy
FROM cells"""

TX_TYPE_CLASS_REPORT = f"""{_LABELLED_RECOMMENDATIONS_CTE}, counts AS (
    SELECT class_name, count(*) FILTER (true_class = number) AS support,
           count(*) FILTER (predicted_class = number) AS recommended,
           count(*) FILTER (true_class = number AND predicted_class = number) AS correct
    FROM classes LEFT JOIN judged ON true GROUP BY class_name
), report AS (
    SELECT class_name, support, {share("correct", "recommended")} AS precision_rate,
           {share("correct", "support")} AS recall_rate,
           {share("2 * precision_rate * recall_rate", "precision_rate + recall_rate")} AS f1
    FROM counts
)
FROM report
UNION ALL
SELECT 'macro', sum(support)::BIGINT, avg(precision_rate), avg(recall_rate), avg(f1) FROM report
UNION ALL
SELECT 'weighted', sum(support)::BIGINT, {share("sum(precision_rate * support)", "sum(support)")},
       {share("sum(recall_rate * support)", "sum(support)")},
       {share("sum(f1 * support)", "sum(support)")}
FROM report"""
