"""DuckDB reference SQL for the horizon query that does not require a model."""

_PROBABILITY = "if({0} IS NULL OR isnan({0}), 0, {0})"
_SEGMENT = """CASE WHEN score_{0} < 0.4 THEN 'Baja' WHEN score_{0} < 0.7 THEN 'Media'
                   ELSE 'Alta' END AS seg_first_tx_{0}"""
_VIABLE_TX_TYPES = """(
    SELECT first_tx_type FROM score_log peer
    WHERE peer.channel_detail = score_log.channel_detail AND first_tx_type IS NOT NULL
      AND activation_date_ever - signup_date BETWEEN 0 AND {1}
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS canal_tx_mas_viable_{0}"""

HORIZON_SCORE_SEGMENTS = f"""
SELECT score_id,
       least(1, greatest(0, {_PROBABILITY.format("p_w0")} + {_PROBABILITY.format("p_w1")}))
           AS score_dia,
       least(1, greatest(0, score_dia + {_PROBABILITY.format("p_w7")})) AS score_semana,
       least(1, greatest(0, score_semana + {_PROBABILITY.format("p_w30")})) AS score_mes,
       {_SEGMENT.format("dia")}, {_SEGMENT.format("semana")}, {_SEGMENT.format("mes")},
       {_VIABLE_TX_TYPES.format("dia", 1)}, {_VIABLE_TX_TYPES.format("semana", 7)}, {_VIABLE_TX_TYPES.format("mes", 30)}
FROM score_log"""
