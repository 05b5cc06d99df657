"""DuckDB SQL fragments shared by the reference queries."""

LABELLED_USERS = """
    SELECT *, signup_date >= max(signup_date) OVER () - 14 AS is_holdout
    FROM labelled_signups WHERE label_activated_30d IN (0, 1)"""

PREDICTIONS = """
    SELECT *, score_w30 AS score, label_activated_30d AS y,
           CASE WHEN score_cash_in BETWEEN 0 AND 1 AND score_spei BETWEEN 0 AND 1
                     AND score_p2p BETWEEN 0 AND 1
                THEN CASE WHEN score_cash_in >= greatest(score_spei, score_p2p) THEN 0
                          WHEN score_spei >= score_p2p THEN 1 ELSE 2 END
           END AS tx_type_reco,
           ['Cash_In', 'SPEI', 'P2P'][tx_type_reco + 1] AS tx_type_reco_name
    FROM score_log"""

VALID_SCORES = f"{PREDICTIONS} WHERE score_w30 BETWEEN 0 AND 1"

LABELLED_SCORES = f"{VALID_SCORES} AND label_activated_30d IN (0, 1)"

SCORES_BY_PERIOD = f"""
    SELECT *, CASE WHEN signup_date >= max(signup_date) OVER () - 8 THEN 'test'
                   WHEN signup_date >= max(signup_date) OVER () - 22 THEN 'validation'
                   ELSE 'train' END AS split_name
    FROM ({LABELLED_SCORES}) WHERE signup_date IS NOT NULL"""

HORIZON_SCORES = """
    SELECT horizon, artifact_version, score,
           if(activation_date_ever - signup_date BETWEEN opens AND closes, 1, 0) AS y
    FROM (SELECT *, unnest(['W0', 'W1', 'W7', 'W30']) AS horizon,
                 unnest([p_w0, p_w1, p_w7, p_w30]) AS score,
                 unnest([0, 1, 2, 8]) AS opens, unnest([0, 1, 7, 30]) AS closes
          FROM score_log WHERE signup_date IS NOT NULL AND label_activated_30d IS NOT NULL)
    WHERE score BETWEEN 0 AND 1"""

FUNDING_RULES = """
    SELECT transaction_type AS first_tx_type, last(tx_class ORDER BY rule_id) AS true_class
    FROM tx_type_rules WHERE rule_set = 'funding' GROUP BY 1 HAVING true_class IN (0, 1, 2)"""


def share(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that defaults to 0 on a zero denominator or a null operand."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def quantiles_sql(relation: str, n_bins: int, first_step: int, last_step: int) -> str:
    """Return SQL for the exact per-group quantiles of ``score`` at each ``step / n_bins``.

    The output columns are ``grp``, ``step`` and ``edge``.
    """
    return f"""
    WITH placed AS (
        SELECT grp, score, row_number() OVER (PARTITION BY grp ORDER BY score) - 1 AS place
        FROM {relation}
    ), wanted AS (
        SELECT grp, step, step * (n - 1) AS scaled
        FROM (SELECT grp, count(*) AS n FROM {relation} GROUP BY grp),
             range({first_step}, {last_step + 1}) steps(step)
    )
    SELECT wanted.grp, step,
           low.score + (high.score - low.score) * (scaled % {n_bins} / {n_bins}) AS edge
    FROM wanted
    JOIN placed low ON low.grp = wanted.grp AND low.place = scaled // {n_bins}
    JOIN placed high ON high.grp = wanted.grp AND high.place = (scaled + {n_bins - 1}) // {n_bins}"""


def collapse_rare_values_sql(
    relation: str, column: str, top_n: int, other_label: str
) -> str:
    """Return SQL that replaces all but the ``top_n`` most frequent values with ``other_label``."""
    value_expr = f"coalesce({column}, 'None')"
    top_values_sql = f"SELECT {value_expr} FROM {relation} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT {top_n}"
    return f"if({value_expr} IN ({top_values_sql}), {value_expr}, '{other_label}')"


def expanding_folds_sql(relation: str, id_col: str) -> str:
    """Return SQL that assigns rows to expanding-window cross-validation folds.

    The added columns include ``row_pos``, ``fold``, ``train_end`` and ``is_validated``.
    """
    return f"""
    WITH placed AS (
        SELECT *, row_number() OVER (ORDER BY signup_date, {id_col}) AS row_pos,
               count(*) OVER () AS size
        FROM {relation}
    ), blocks AS (
        SELECT *, greatest(0, 5 - (size - row_pos) // (size // 6))::INT AS fold
        FROM placed WHERE size >= 6
    ), ends AS (
        SELECT fold + 1 AS fold, max(signup_date) AS train_end FROM blocks GROUP BY blocks.fold
    )
    SELECT *, fold > 0 AND (
        signup_date >= train_end + 3
        OR count(*) FILTER (signup_date >= train_end + 3) OVER (PARTITION BY fold) < 100
    ) AS is_validated
    FROM blocks LEFT JOIN ends USING (fold)"""
