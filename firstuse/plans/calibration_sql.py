"""DuckDB reference SQL for the score distribution, calibration and drift queries."""

from firstuse.plans.inputs_sql import (
    LABELLED_SCORES,
    VALID_SCORES,
    collapse_rare_values_sql,
    quantiles_sql,
    share,
)

_SCORES = [
    "score_w30",
    "score_cash_in",
    "score_spei",
    "score_p2p",
    "p_w0",
    "p_w1",
    "p_w7",
    "p_w30",
]

SCORE_DESCRIBE = f"""
WITH cells AS (
    SELECT score_id, column_name, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT score_id, unnest({_SCORES}) AS column_name, unnest([{", ".join(_SCORES)}]) AS raw
          FROM score_log)
)
SELECT column_name, count(x) AS n, count(score_id) - n AS n_missing, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT unnest({_SCORES}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name"""

SCORE_HISTOGRAMS = f"""
WITH scored AS ({VALID_SCORES}), grouped AS (
    SELECT 'overall' AS breakdown, 'ALL' AS group_name, 40 AS bins, score FROM scored
    UNION ALL SELECT 'label', y::TEXT, 50, score FROM scored WHERE y IN (0, 1)
    UNION ALL SELECT 'channel', {collapse_rare_values_sql("scored", "channel_detail", 4, "OTRO")}, 40, score
              FROM scored
), bins AS (
    SELECT breakdown, group_name, unnest(range(bins))::INT AS bin,
           min(score) - if(min(score) = max(score), 0.5, 0) AS lo,
           max(score) + if(min(score) = max(score), 0.5, 0) AS hi
    FROM grouped GROUP BY breakdown, group_name, bins
)
SELECT breakdown, group_name, bin, lo, hi,
       count(*) FILTER (least(floor((score - lo) / (hi - lo) * bins), bins - 1) = bin) AS n
FROM bins JOIN grouped USING (breakdown, group_name) GROUP BY ALL"""

CALIBRATION_UNIFORM_BINS = f"""
WITH scored AS ({LABELLED_SCORES}), bins AS (
    SELECT (SELECT count(*) FROM range(1, 10) edges(tenth) WHERE tenth / 10 < score)::INT AS bin,
           count(*) AS n, avg(score) AS mean_score, avg(y) AS positive_rate
    FROM scored GROUP BY 1
)
SELECT *, avg(abs(mean_score - positive_rate)) OVER () AS ece,
       sum(abs(mean_score - positive_rate) * n) OVER () / sum(n) OVER () AS weighted_ece,
       (SELECT avg((score - y) ** 2) FROM scored) AS brier
FROM bins"""

_BINNED_SCORES = """
    SELECT grp, score, y, (count(*) FILTER (edge < score))::INT AS bin
    FROM scored JOIN edges USING (grp) GROUP BY grp, score_id, score, y"""

CALIBRATION_QUANTILE_BINS = f"""
WITH scored AS (SELECT *, 1 AS grp FROM ({LABELLED_SCORES})),
     edges AS ({quantiles_sql("scored", 20, 1, 19)})
SELECT bin, count(*) AS n_rows, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_score, avg(y) AS positive_rate
FROM ({_BINNED_SCORES}) GROUP BY bin"""

CALIBRATION_BY_CHANNEL = f"""
WITH labelled AS ({LABELLED_SCORES}), scored AS (
    FROM (SELECT *, {collapse_rare_values_sql("labelled", "channel_detail", 4, "OTRO")} AS grp FROM labelled)
    QUALIFY count(*) OVER (PARTITION BY grp) >= 1000
), edges AS ({quantiles_sql("scored", 10, 1, 9)})
SELECT grp AS channel_group, bin, count(*) AS n_rows, avg(score) AS mean_score,
       avg(y) AS positive_rate
FROM ({_BINNED_SCORES}) GROUP BY grp, bin"""

_DECILE_BINS = f"""
    SELECT grp, step::INT AS bin, edge - if(step = 0, 1e-6, 0) AS lo,
           lead(edge) OVER (PARTITION BY grp ORDER BY step) + if(step = 9, 1e-6, 0) AS hi
    FROM ({quantiles_sql("baseline", 10, 0, 10)}) QUALIFY hi IS NOT NULL"""
_IN_BIN = "score >= lo AND (score < hi OR bin = 9 AND score = hi)"
_PSI_TERM = "(b - a) * ln((b + 1e-9) / (a + 1e-9))"
_DRIFT_LEVEL = """CASE WHEN psi > 0.3 THEN 'high' WHEN psi > 0.2 THEN 'moderate'
                 WHEN psi > 0.1 THEN 'slight' ELSE 'stable' END"""

SCORE_DRIFT_PSI = f"""
WITH scored AS (
    SELECT 1 AS grp, score,
           row_number() OVER (ORDER BY signup_date, score_id) <= count(*) OVER () // 2 AS is_early
    FROM ({VALID_SCORES}) WHERE signup_date IS NOT NULL
), baseline AS (FROM scored WHERE is_early), counts AS (
    SELECT bin, lo, hi, count(*) FILTER (is_early AND {_IN_BIN}) AS n_early,
           count(*) FILTER (NOT is_early AND {_IN_BIN}) AS n_late
    FROM ({_DECILE_BINS}) JOIN scored USING (grp) GROUP BY ALL
), shares AS (
    SELECT *, {share("n_early", "sum(n_early) OVER ()")} AS a,
           {share("n_late", "sum(n_late) OVER ()")} AS b
    FROM counts
)
SELECT bin, lo, hi, n_early, n_late, sum({_PSI_TERM}) OVER () AS psi, {_DRIFT_LEVEL} AS drift
FROM shares"""

RUN_DRIFT_MONITOR = f"""
WITH scored AS (
    SELECT artifact_version AS grp, run_id, score,
           min(run_id) OVER (PARTITION BY artifact_version) AS baseline_run
    FROM ({VALID_SCORES})
), baseline AS (FROM scored WHERE run_id = baseline_run), counts AS (
    SELECT grp, run_id, baseline_run, bin, count(*) AS n_rows, count(*) FILTER ({_IN_BIN}) AS n
    FROM ({_DECILE_BINS}) JOIN scored USING (grp) GROUP BY ALL
), shares AS (
    SELECT *, {share("n", "sum(n) OVER (PARTITION BY grp, run_id)")} AS b FROM counts
)
SELECT grp AS artifact_version, run_id, baseline_run, n_rows,
       (n_rows - sum(n))::BIGINT AS n_outside, sum({_PSI_TERM}) AS psi, {_DRIFT_LEVEL} AS drift
FROM shares JOIN (SELECT grp, bin, b AS a FROM shares WHERE run_id = baseline_run) USING (grp, bin)
GROUP BY grp, run_id, baseline_run, n_rows"""
