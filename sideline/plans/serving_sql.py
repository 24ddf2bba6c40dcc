"""DuckDB SQL equivalents of :mod:`sideline.plans.serving`, run against views named after the source tables."""

from sideline.plans.evaluation_sql import accuracy_by_time_sql
from sideline.plans.history_sql import FEATURE_ROWS, TRAINING_SET, number
from sideline.schemas import NUMERIC_FEATURES

SERVING_RUN = f"""
SELECT run_id
FROM model_runs
WHERE experiment = 'win_prob' AND {number("metrics['r2']")} NOTNULL AND run_id IN (SELECT run_id FROM model_trees)
ORDER BY metrics['r2'] DESC, started_at DESC, run_id
LIMIT 1
"""

HOME_WIN_PROB = "if(posteam_is_home, win_prob, 1 - win_prob)"
MSE = "avg((win - win_prob) ** 2)"
R2 = f"CASE WHEN min(win) < max(win) THEN 1 - {MSE} / var_pop(win) END"
_CORRECT = "((win >= 0.5) = (win_prob >= 0.5))::INT"
ACCURACY = f"avg({_CORRECT})"


def scoring_sql(features_query: str, run_ids_query: str = SERVING_RUN) -> str:
    """Build SQL that scores each feature row with each run's model by traversing every tree.

    The query adds the prediction as ``win_prob`` and the run ID as ``scored_by``.
    """
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({features_query})),
    tree AS MATERIALIZED (SELECT * FROM model_trees WHERE run_id IN ({run_ids_query})),
    node AS MATERIALIZED (
        SELECT run_id AS scored_by, tree_id, generate_subscripts(nodes, 1) - 1 AS node_id,
               unnest(nodes, recursive := true)
        FROM tree
    ),
    walk AS (
        SELECT row_id, tree_id, 0 AS node_id FROM numbered, tree
        UNION ALL
        SELECT row_id, tree_id,
               if(CASE feature {" ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_FEATURES)}
                      ELSE (feature IN ('posteam_is_home=' || posteam_is_home, 'location=' || location))::INT
                  END <= threshold, left_child, right_child)
        FROM walk JOIN node USING (tree_id, node_id) JOIN numbered USING (row_id)
        WHERE feature IS NOT NULL
    ),
    verdict AS (
        SELECT row_id, scored_by, avg(leaf_value) AS win_prob FROM walk JOIN node USING (tree_id, node_id) GROUP BY ALL
    )
    SELECT * EXCLUDE row_id FROM numbered JOIN verdict USING (row_id)"""


TOP_RUNS = f"""
SELECT experiment, key AS metric, direction, run_id, value AS metric_value,
       run_id IN (SELECT run_id FROM model_trees) AS has_model
FROM (SELECT *, unnest(map_entries(metrics), recursive := true) FROM model_runs),
     (VALUES ('highest', -1), ('lowest', 1)) directions (direction, factor)
WHERE {number("value")} NOTNULL
QUALIFY row_number() OVER (PARTITION BY experiment, key, direction ORDER BY factor * value, started_at DESC, run_id) = 1
"""

_SCORED_HELD_OUT = scoring_sql(
    f"SELECT * FROM eval_rows WHERE run_id = ({SERVING_RUN})"
)

BEST_RUN_EVALUATION = f"""
SELECT run_id, metrics['r2'] AS recorded_r2, row_count, r2, mse
FROM model_runs, (SELECT count(*) AS row_count, {R2} AS r2, {MSE} AS mse FROM ({_SCORED_HELD_OUT}))
WHERE run_id = ({SERVING_RUN})
"""

SERVING_ACCURACY_BY_TIME = accuracy_by_time_sql(
    f"SELECT *, {_CORRECT} AS correct FROM ({_SCORED_HELD_OUT})"
)

SCORED_HISTORY = f"SELECT * EXCLUDE scored_by, {HOME_WIN_PROB} AS home_win_prob FROM ({scoring_sql(FEATURE_ROWS)})"

BLENDED_PROBABILITIES = f"""
SELECT game_id, play_id,
       coalesce(1 / (1 + exp(-({number("spread_line")}) / 7.5)), 0.5) AS pregame_prob,
       home_win_prob AS ingame_prob,
       if(qtr = 1, least(time_seconds / 900, 1), 0) AS pregame_weight,
       pregame_weight * pregame_prob + (1 - pregame_weight) * ingame_prob AS blended_prob
FROM ({SCORED_HISTORY}) LEFT JOIN games USING (game_id)
"""

LEADERBOARD = f"""
SELECT run_id, (row_number() OVER (ORDER BY mse, run_id))::INT AS place, tree_count,
       coalesce(measured, 0) AS row_count, r2, mse, accuracy
FROM (SELECT run_id, count(*) AS tree_count FROM model_trees GROUP BY run_id)
LEFT JOIN (
    SELECT scored_by AS run_id, count(*) AS measured, {R2} AS r2, {MSE} AS mse, {ACCURACY} AS accuracy
    FROM ({scoring_sql(TRAINING_SET, "SELECT run_id FROM model_trees")})
    GROUP BY scored_by
) USING (run_id)
"""

_CANDIDATES = """
SELECT run_id FROM model_runs
WHERE experiment = 'win_prob' AND stage IN ('production', 'staging') AND run_id IN (SELECT run_id FROM model_trees)
"""

PROMOTION = f"""
WITH measured AS (
    SELECT * FROM model_runs LEFT JOIN (
        SELECT scored_by AS run_id, {MSE} AS mse FROM ({scoring_sql("SELECT * FROM eval_rows", _CANDIDATES)}) GROUP BY 1
    ) USING (run_id)
),
winner AS (
    SELECT run_id FROM measured WHERE run_id IN ({_CANDIDATES})
    ORDER BY mse, stage = 'production' DESC, started_at DESC, run_id
    LIMIT 1
)
SELECT run_id, experiment, stage AS old_stage,
       CASE WHEN run_id IN (FROM winner) THEN 'production'
            WHEN experiment = 'win_prob' AND stage = 'production' AND EXISTS (FROM winner) THEN 'archived'
            ELSE stage END AS new_stage,
       mse
FROM measured
"""
