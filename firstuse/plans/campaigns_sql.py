"""DuckDB reference SQL for the threshold, campaign and fairness queries."""

from firstuse.plans.inputs_sql import (
    HORIZON_SCORES,
    LABELLED_SCORES,
    SCORES_BY_PERIOD,
    VALID_SCORES,
    collapse_rare_values_sql,
    quantiles_sql,
    share,
)

_CONFUSION_COUNTS = """
    count(*) FILTER (score >= threshold AND y = 1) AS tp,
    count(*) FILTER (score >= threshold AND y = 0) AS fp,
    count(*) FILTER (score < threshold AND y = 1) AS fn,
    count(*) FILTER (score < threshold AND y = 0) AS tn"""
_PRECISION_RECALL = f"""
    {share("tp", "tp + fp")} AS precision_rate, {share("tp", "tp + fn")} AS recall_rate"""
_NPV = f"{share('tn', 'tn + fn')} AS npv"
_F1 = f"{share('2 * tp', '2 * tp + fp + fn')} AS f1"
_PROFIT_COLUMNS = "150 * tp AS revenue, 10 * (tp + fp) AS contact_cost, revenue - contact_cost AS profit"
_ROI = f"{share('100 * profit', 'contact_cost')} AS roi_pct"
_THRESHOLD_GRID = "(SELECT pct::INT AS threshold_pct, pct / 100 AS threshold FROM range(1, 100) r(pct))"

PROFIT_THRESHOLD_SWEEP = f"""
SELECT threshold_pct, tp + fp AS contacted, tp, fp, fn, {_PROFIT_COLUMNS}, {_PRECISION_RECALL}, {_ROI},
       row_number() OVER (ORDER BY profit DESC, threshold_pct) = 1 AS is_best
FROM (SELECT threshold_pct, {_CONFUSION_COUNTS}
      FROM {_THRESHOLD_GRID} LEFT JOIN ({LABELLED_SCORES}) ON true GROUP BY threshold_pct)"""

CAMPAIGN_BUSINESS_PROJECTION = f"""
WITH sweep AS (
    SELECT split_name, threshold_pct, {_CONFUSION_COUNTS}, {_PROFIT_COLUMNS}
    FROM (SELECT *, unnest(['validation', 'test']) AS split_name FROM {_THRESHOLD_GRID})
    LEFT JOIN ({SCORES_BY_PERIOD}) USING (split_name) GROUP BY split_name, threshold_pct
)
SELECT *, {_ROI}, {_PRECISION_RECALL}, {_F1} FROM sweep
WHERE threshold_pct = (SELECT threshold_pct FROM sweep WHERE split_name = 'validation'
                       ORDER BY profit DESC, threshold_pct LIMIT 1)"""

MIN_COST_THRESHOLD = f"""
WITH scored AS (SELECT *, 1 AS grp FROM ({LABELLED_SCORES})), candidates AS (
    SELECT 'central' AS grid, edge AS threshold FROM ({quantiles_sql("scored", 20, 1, 19)})
    UNION SELECT 'full', edge FROM ({quantiles_sql("scored", 149, 0, 149)})
), counted AS (SELECT grid, threshold, {_CONFUSION_COUNTS} FROM candidates, scored GROUP BY ALL)
SELECT grid, cost_fp, cost_fn, threshold, cost_fp * fp + cost_fn * fn AS total_cost,
       tp, fp, fn, tn, {_PRECISION_RECALL}, {_NPV}
FROM counted, (VALUES (1, 5), (2, 2), (5, 1)) costs(cost_fp, cost_fn)
QUALIFY row_number() OVER (PARTITION BY grid, cost_fp ORDER BY total_cost, threshold) = 1"""

MAX_NPV_THRESHOLD = f"""
WITH placed AS (
    SELECT artifact_version, count(*) OVER own AS n, row_number() OVER falling - 1 AS cut_pos,
           score AS threshold,
           avg(1 - y) OVER (falling ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS npv
    FROM ({LABELLED_SCORES})
    WINDOW own AS (PARTITION BY artifact_version), falling AS (own ORDER BY score DESC, score_id)
), cuts AS (
    SELECT artifact_version, point * (n - 1) // greatest(1, least(200, n) - 1) AS cut_pos
    FROM (SELECT *, unnest(range(least(200, n))) AS point FROM placed WHERE cut_pos = 0)
)
SELECT *,
       row_number() OVER (PARTITION BY artifact_version ORDER BY npv DESC, cut_pos) = 1 AS is_best
FROM placed JOIN cuts USING (artifact_version, cut_pos)"""

_CHANNEL_THRESHOLDS = f"""
WITH labelled AS ({LABELLED_SCORES}), scored AS (
    SELECT '_GLOBAL_' AS grp, score, y FROM labelled
    UNION ALL
    SELECT channel_detail, score, y FROM labelled WHERE channel_detail IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY channel_detail) >= 3000
), candidates AS (
    SELECT DISTINCT grp, edge AS threshold,
           CASE grp WHEN 'POS' THEN 1 WHEN 'LOYALTY' THEN 6 ELSE 2 END AS cost_fp,
           if(grp = 'LOYALTY', 1, 2) AS cost_fn
    FROM ({quantiles_sql("scored", 20, 1, 19)})
), thresholds AS (
    SELECT grp AS group_name, count(*) AS n_rows, cost_fp, cost_fn, threshold, {_CONFUSION_COUNTS},
           cost_fp * fp + cost_fn * fn AS total_cost
    FROM candidates JOIN scored USING (grp) GROUP BY grp, cost_fp, cost_fn, threshold
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY total_cost, threshold) = 1
)"""

CHANNEL_COST_THRESHOLDS = (
    f"{_CHANNEL_THRESHOLDS} SELECT * EXCLUDE (tp, tn) FROM thresholds"
)

_GLOBAL_THRESHOLD = "(SELECT threshold FROM thresholds WHERE group_name = '_GLOBAL_')"

CHANNEL_THRESHOLD_EVALUATION = f"""{_CHANNEL_THRESHOLDS}, decided AS (
    SELECT unnest([coalesce(channel_detail, 'None'), 'ALL']) AS channel_detail, score, y,
           coalesce(threshold, {_GLOBAL_THRESHOLD}) AS threshold
    FROM labelled LEFT JOIN thresholds ON group_name = channel_detail
)
SELECT channel_detail, {_CONFUSION_COUNTS}, {_PRECISION_RECALL}, {_NPV}
FROM decided GROUP BY channel_detail"""

FAIRNESS_ERROR_RATES = f"""{_CHANNEL_THRESHOLDS}, decided AS (
    SELECT unnest(['gender', 'state_abbr', 'channel_detail']) AS attribute,
           unnest([gender, state_abbr, channel_detail]) AS group_name, score, y,
           {_GLOBAL_THRESHOLD} AS threshold
    FROM labelled
)
SELECT attribute, group_name, n_rows, threshold,
       {share("tp", "tp + fn")} AS tpr, {share("fp", "fp + tn")} AS fpr
FROM (SELECT attribute, group_name, threshold, count(*) AS n_rows, {_CONFUSION_COUNTS}
      FROM decided GROUP BY ALL)
WHERE group_name IS NOT NULL AND n_rows >= 50"""

HORIZON_THRESHOLD_SEARCH = f"""
WITH scored AS ({HORIZON_SCORES}), padded AS (
    SELECT horizon, score, y FROM scored UNION ALL SELECT DISTINCT horizon, 0.99, NULL FROM scored
), counted AS (
    SELECT DISTINCT horizon, score AS threshold,
           count(*) FILTER (y = 1) OVER falling AS tp, count(*) FILTER (y = 0) OVER falling AS fp,
           count(*) FILTER (y = 1) OVER own - tp AS fn, count(*) FILTER (y = 0) OVER own - fp AS tn
    FROM padded WINDOW own AS (PARTITION BY horizon), falling AS (own ORDER BY score DESC)
)
SELECT horizon, objective, threshold, tp, fp, fn, tn, 2 * fp + 2 * fn AS total_cost,
       {_PRECISION_RECALL}, {_F1}
FROM counted, (VALUES ('cost'), ('f1')) objectives(objective)
WHERE threshold BETWEEN 0.01 AND 0.99
QUALIFY row_number() OVER (
    PARTITION BY horizon, objective
    ORDER BY if(objective = 'cost', total_cost, -f1), threshold) = 1"""

TOP_PROPENSITY_USERS = f"""
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY score DESC, score_id))::INT AS row_pos,
       score_id, user_id, signup_date, score_w30, tx_type_reco_name
FROM ({VALID_SCORES}) QUALIFY row_pos <= 20"""

CAMPAIGN_CONTACT_RUN = f"""
WITH users AS (
    FROM (SELECT DISTINCT ON (user_id) * FROM ({VALID_SCORES})
          ORDER BY user_id, scored_at_utc DESC, score_id DESC),
         (VALUES (10), (90)) costs(contact_cost)
), profits AS (
    SELECT contact_cost, artifact_version, pct::INT AS threshold_pct,
           sum(if(score_w30 >= pct / 100, 150 * label_activated_30d - contact_cost, 0)) AS profit
    FROM users, range(1, 100) thresholds(pct) WHERE label_activated_30d IN (0, 1) GROUP BY ALL
), best AS (
    SELECT DISTINCT ON (contact_cost, artifact_version) * FROM profits
    ORDER BY contact_cost, artifact_version, profit DESC, threshold_pct
)
SELECT contact_cost, user_id, artifact_version, score_w30, threshold_pct,
       coalesce(score_w30 >= threshold_pct / 100, false) AS contact, tx_type_reco_name
FROM users LEFT JOIN best USING (contact_cost, artifact_version)
WHERE label_activated_30d IS NULL AND activation_date_ever IS NULL
  AND DATE '2025-11-21' - signup_date BETWEEN 0 AND 29"""

CAMPAIGN_TARGET_LIST = f"""
WITH users AS (
    SELECT user_id, row_number() OVER (ORDER BY score DESC, user_id) AS row_pos, score_w30,
           row_pos <= greatest(1, count(*) OVER () // 10) AS within_budget, tx_type_reco_name
    FROM (SELECT DISTINCT ON (user_id) * FROM ({VALID_SCORES})
          ORDER BY user_id, scored_at_utc DESC, score_id DESC)
)
FROM users WHERE score_w30 >= (SELECT min(score_w30) FROM users WHERE within_budget)"""

RECOMMENDATION_MIX_BY_BUDGET = f"""
WITH placed AS (
    SELECT tx_type_reco_name, row_number() OVER (ORDER BY score DESC, score_id) AS place,
           count(*) OVER () AS n
    FROM ({VALID_SCORES})
)
SELECT budget_pct, tx_type_reco_name, greatest(1, n * budget_pct // 100) AS k, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY budget_pct) AS reco_share
FROM placed, (VALUES (1), (2), (5), (10)) budgets(budget_pct)
WHERE place <= k AND tx_type_reco_name IS NOT NULL GROUP BY 1, 2, 3"""

FAIRNESS_PARITY_AT_BUDGET = f"""
WITH labelled AS ({LABELLED_SCORES}), decided AS (
    SELECT y, gender, channel_detail, {collapse_rare_values_sql("labelled", "state_abbr", 10, "OT")} AS state,
           row_number() OVER (ORDER BY score DESC, score_id)
               <= greatest(1, count(*) OVER () // 10) AS selected
    FROM labelled
), rates AS (
    SELECT attribute, coalesce(x, 'None') AS group_name, count(*) AS n_rows,
           count(*) FILTER (selected) AS n_selected, n_selected / n_rows AS selection_rate,
           coalesce(avg(selected::INT) FILTER (y = 1), 0) AS tpr,
           coalesce(avg(selected::INT) FILTER (y = 0), 0) AS fpr
    FROM (SELECT y, selected, unnest(['gender', 'channel_detail', 'state_abbr']) AS attribute,
                 unnest([gender, channel_detail, state]) AS x
          FROM decided)
    GROUP BY 1, 2
)
SELECT *, max(selection_rate) OVER w - min(selection_rate) OVER w AS dp_diff,
       greatest(max(tpr) OVER w - min(tpr) OVER w, max(fpr) OVER w - min(fpr) OVER w) AS eo_diff
FROM rates WINDOW w AS (PARTITION BY attribute)"""
