"""DuckDB reference queries for :mod:`sideline.plans.evaluation`, run against views named after the tables."""

from sideline.plans.history_sql import (
    FEATURE_LIST,
    MERGED_PLAYS,
    OUTCOME,
    features_sql,
    number,
)

PREDICTIONS_WITH_TRUTH = f"""
SELECT run_id, game_id, play_id, season, {FEATURE_LIST},
       win_prob AS prediction,
       if(posteam_is_home, prediction, 1 - prediction) AS prediction_home,
       {OUTCOME} AS actual,
       ((prediction >= 0.5) = (actual >= 0.5))::INT AS correct
FROM (
    SELECT * FROM prediction_log
    WHERE {number("win_prob")} BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY run_id, game_id, play_id ORDER BY predicted_at DESC, win_prob DESC) = 1
)
JOIN ({features_sql(f"({MERGED_PLAYS})", "season", "result")}) USING (game_id, play_id)
"""

_DECIDED = f"WITH decided AS MATERIALIZED (SELECT * FROM ({PREDICTIONS_WITH_TRUTH}) WHERE actual IS NOT NULL)"

RUN_METRICS = f"""{_DECIDED}
SELECT run_id, count(*) AS row_count,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg((actual - prediction) ** 2) / var_pop(actual) END AS r2,
       avg((actual - prediction) ** 2) AS mse,
       -avg(actual * ln(prediction + 1e-15) + (1 - actual) * ln((1 - prediction) + 1e-15)) AS log_loss,
       avg(correct) AS accuracy
FROM decided
GROUP BY run_id
"""


def _rank_sum_auc(group_by: str, *extra_columns: str) -> str:
    return f"""{_DECIDED},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY {group_by}, actual = 0.5 ORDER BY prediction)
                  + (count(*) OVER (PARTITION BY {group_by}, actual = 0.5, prediction) - 1) / 2 AS middle_rank
        FROM decided
    )
    SELECT {group_by}, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
           {"".join(f"{column}, " for column in extra_columns)}
           (sum(middle_rank) FILTER (actual = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM ranked
    GROUP BY {group_by}"""


RUN_AUC = _rank_sum_auc("run_id", "count(*) FILTER (actual = 0.5) AS ties")

EXACT_AUC_BY_SEASON = (
    f"SELECT * FROM ({_rank_sum_auc('run_id, season')}) WHERE positives + negatives > 0"
)


def accuracy_by_time_sql(predictions_query: str) -> str:
    """Build a query for each run's accuracy (mean of ``correct``) in 20 bins of game time remaining."""
    return f"""
    WITH judged AS MATERIALIZED ({predictions_query}),
    bins AS (
        SELECT run_id, min(time_seconds_total)::BIGINT AS lo, max(time_seconds_total) - lo AS width,
               unnest(range(20)) AS k
        FROM judged
        GROUP BY run_id
    )
    SELECT b.run_id, k::INT AS time_bucket, lo + k * width / 20 AS lower_edge, lo + (k + 1) * width / 20 AS upper_edge,
           count(correct) AS row_count, avg(correct) AS accuracy
    FROM bins b
    LEFT JOIN judged d ON d.run_id = b.run_id AND if(
        width = 0,
        k = 9,
        (k = 0 OR 20 * (time_seconds_total - lo) > k * width) AND 20 * (time_seconds_total - lo) <= (k + 1) * width
    )
    GROUP BY ALL"""


ACCURACY_BY_TIME = accuracy_by_time_sql(f"{_DECIDED} SELECT * FROM decided")

CALIBRATION_BY_QUARTER = f"""{_DECIDED}
SELECT run_id, qtr, least(floor(10 * prediction), 9)::INT AS probability_bin, count(*) AS row_count,
       count(DISTINCT game_id) AS game_count, avg(prediction) AS mean_prediction, avg(actual) AS win_rate
FROM decided
GROUP BY ALL
"""

_SEGMENTS = {
    name: name for name in ("season", "qtr", "down", "posteam_is_home", "location")
} | {"all": "'all'"}

ERROR_BY_SEGMENT = _DECIDED + " UNION ALL ".join(f"""
    SELECT run_id, '{dimension}' AS dimension, {segment}::VARCHAR AS segment, count(*) AS row_count,
           avg((actual - prediction) ** 2) AS mse, avg(correct) AS accuracy
    FROM decided
    GROUP BY ALL""" for dimension, segment in _SEGMENTS.items())

RUN_PAIRS = f"""{_DECIDED}
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_plays,
       avg((a.actual - a.prediction) ** 2) AS mse_a, avg((b.actual - b.prediction) ** 2) AS mse_b,
       avg(abs(a.prediction - b.prediction)) AS mean_gap,
       count(*) FILTER (a.correct > b.correct) AS only_a_correct,
       count(*) FILTER (a.correct < b.correct) AS only_b_correct
FROM decided a JOIN decided b USING (game_id, play_id)
WHERE a.run_id < b.run_id
GROUP BY ALL
"""

WIN_RATE_BY_PREDICTION = f"""{_DECIDED}
SELECT run_id, prediction, count(*) AS row_count, avg(actual) AS win_rate FROM decided GROUP BY ALL
"""

TEAM_GAMES = """
SELECT game_id, row_number() OVER (ORDER BY game_id) AS position
FROM (SELECT DISTINCT game_id FROM prediction_log WHERE contains(game_id, 'VOR'))
"""

TRAJECTORIES = f"""
SELECT run_id, game_id, play_id,
       (row_number() OVER (PARTITION BY run_id, game_id ORDER BY time_seconds_total DESC, play_id))::INT AS position,
       (row_number() OVER (PARTITION BY run_id, game_id ORDER BY play_id))::INT AS play_position,
       qtr, time_seconds_total, prediction, prediction_home
FROM ({PREDICTIONS_WITH_TRUTH})
"""

_STEPS = f"""
SELECT *, prediction_home AS home_prob_before,
       lead(prediction_home) OVER (PARTITION BY run_id, game_id ORDER BY play_id) AS home_prob_after
FROM ({PREDICTIONS_WITH_TRUTH})
"""

TOP_SWINGS = f"""
SELECT run_id, season, (row_number() OVER (PARTITION BY run_id, season ORDER BY abs(swing) DESC, game_id, play_id))::INT
           AS place,
       game_id, play_id, home_prob_before, home_prob_after, swing
FROM (SELECT *, round(home_prob_after - home_prob_before, 6) AS swing FROM ({_STEPS}))
WHERE swing IS NOT NULL
QUALIFY place <= 10
"""

GAME_SUMMARIES = f"""
SELECT run_id, game_id, count(*) AS play_count,
       round(coalesce(sum(abs(home_prob_after - home_prob_before)), 0), 6) AS total_movement,
       count(*) FILTER ((home_prob_after >= 0.5) <> (home_prob_before >= 0.5)) AS favourite_changes,
       min(CASE actual WHEN 1 THEN prediction WHEN 0 THEN 1 - prediction END) AS winner_low
FROM ({_STEPS})
GROUP BY ALL
"""
