"""DuckDB SQL equivalents of :mod:`sideline.plans.inputs`, run against views named after the source tables."""

from sideline.plans.feed_sql import FIRST_SCORABLE_FEATURES
from sideline.plans.history_sql import FEATURE_LIST, FEATURE_ROWS
from sideline.plans.live_sql import MESSAGE_FEATURES
from sideline.schemas import NUMERIC_FEATURES

DESIGN_MATRIX = f"""
WITH history AS ({FEATURE_ROWS}),
seen AS (
    SELECT list_sort(list(DISTINCT posteam_is_home)) AS sides, list_sort(list(DISTINCT location)) AS sites
    FROM history
)
SELECT source, game_id, play_id,
       [{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)}]
       || [(side = posteam_is_home)::DOUBLE FOR side IN sides]
       || [(site = location)::DOUBLE FOR site IN sites] AS inputs
FROM (
    SELECT 'history' AS source, * FROM history UNION ALL BY NAME SELECT 'live' AS source, * FROM ({MESSAGE_FEATURES})
), seen
"""

FEATURE_DRIFT = f"""
WITH history AS ({FEATURE_ROWS}),
wide AS (
    SELECT source, {", ".join(f"{name}::DOUBLE AS {name}" for name in [*NUMERIC_FEATURES, "posteam_is_home"])},
           (location NOT IN (SELECT location FROM history))::DOUBLE AS unseen_location
    FROM (
        SELECT 'history' AS source, {FEATURE_LIST} FROM history
        UNION ALL SELECT 'messages', {FEATURE_LIST} FROM ({MESSAGE_FEATURES})
        UNION ALL SELECT 'feed', {FEATURE_LIST} FROM ({FIRST_SCORABLE_FEATURES})
    )
),
profile AS (
    SELECT source, feature, count(*) AS row_count, avg(x) AS mean_value, stddev_pop(x) AS std_dev,
           min(x) AS min_value, max(x) AS max_value
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE source) INTO NAME feature VALUE x)
    GROUP BY ALL
)
SELECT p.*, CASE WHEN h.min_value < h.max_value THEN (p.mean_value - h.mean_value) / h.std_dev END AS mean_shift
FROM profile p LEFT JOIN profile h ON h.feature = p.feature AND h.source = 'history'
"""
