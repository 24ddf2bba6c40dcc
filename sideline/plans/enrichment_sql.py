"""DuckDB reference queries for :mod:`sideline.plans.enrichment`, run against views named after the tables."""

from sideline.plans.feed_sql import FIRST_SCORABLE_FEATURES
from sideline.plans.history_sql import (
    FEATURE_LIST,
    FEATURE_ROWS,
    MERGED_PLAYS,
    features_sql,
    number,
)
from sideline.plans.live_sql import MESSAGE_FEATURES

_SCRIMMAGE = f"SELECT * FROM ({MERGED_PLAYS}) WHERE play_type IN ('run', 'pass') AND posteam <> ''"


def _trailing_window(
    window_size: int, partition_by: str, order_by: str = "game_id, play_id"
) -> str:
    return f"(PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"


PLAY_MIX = f"""
SELECT game_id, play_id, posteam, (count(*) OVER recent)::INT AS window_plays,
       avg((play_type = 'run')::INT) OVER recent AS run_rate, avg((play_type = 'pass')::INT) OVER recent AS pass_rate
FROM ({_SCRIMMAGE})
WINDOW recent AS {_trailing_window(10, "game_id, posteam")}
"""

COMPLETION_FORM = f"""
SELECT game_id, play_id, passer_id, (count(*) OVER recent)::INT AS window_passes,
       avg(if(complete_pass = 1, 1, 0)) OVER recent AS completion_rate
FROM ({MERGED_PLAYS})
WHERE play_type = 'pass' AND passer_id <> ''
WINDOW recent AS {_trailing_window(10, "passer_id")}
"""

PRESSURE_AND_EXPLOSIVENESS = f"""
SELECT game_id, play_id, posteam, (count(*) OVER recent)::INT AS window_plays,
       (count(*) FILTER (play_type = 'pass') OVER recent)::INT AS window_passes,
       avg(if(qb_hit = 1, 1, 0)) FILTER (play_type = 'pass') OVER recent AS pressure_rate,
       avg(if(yards_gained >= 20, 1, 0)) OVER recent AS explosive_rate
FROM ({_SCRIMMAGE})
WINDOW recent AS {_trailing_window(50, "posteam")}
"""

ROLLING_EPA = f"""
SELECT game_id, play_id, posteam, defteam, avg(epa) OVER {_trailing_window(50, "posteam")} AS offense_epa,
       CASE WHEN defteam <> '' THEN avg(epa) OVER {_trailing_window(50, "defteam")} END AS defense_epa_allowed
FROM ({_SCRIMMAGE})
"""

RED_ZONE_TRIPS = f"""
SELECT *, (count(*) OVER recent)::INT AS window_trips, avg(scored::INT) OVER recent AS red_zone_rate
FROM (
    SELECT game_id, posteam, drive, min(play_id) FILTER (yardline_100 <= 20) AS entry_play_id,
           count(*) FILTER (touchdown = 1) > 0 AS scored
    FROM ({MERGED_PLAYS})
    WHERE drive IS NOT NULL AND down IS NOT NULL AND posteam <> ''
    GROUP BY ALL
)
WHERE entry_play_id IS NOT NULL
WINDOW recent AS {_trailing_window(10, "posteam", "game_id, entry_play_id")}
"""

POSSESSION_TIME = f"""
WITH timed AS (
    SELECT *,
           if(lead(qtr) OVER game = qtr, greatest(time_seconds - lead(time_seconds) OVER game, 0), time_seconds) AS took
    FROM ({features_sql(f"({MERGED_PLAYS})")})
    WINDOW game AS (PARTITION BY game_id ORDER BY play_id)
)
SELECT game_id, play_id, posteam_is_home,
       (sum(took) OVER (PARTITION BY game_id, posteam_is_home ORDER BY play_id) - took)::BIGINT AS posteam_seconds,
       (sum(took) OVER (PARTITION BY game_id ORDER BY play_id) - took - posteam_seconds)::BIGINT AS defteam_seconds,
       posteam_seconds / nullif(posteam_seconds + defteam_seconds, 0) AS possession_share
FROM timed
"""

TEAM_FORM = f"""
WITH counted AS (SELECT * FROM ({_SCRIMMAGE}) WHERE epa IS NOT NULL AND defteam <> ''),
sides AS (
    SELECT *, dense_rank() OVER (PARTITION BY team ORDER BY game_id) AS game_number
    FROM (
        SELECT posteam AS team, game_id, epa, true AS attacking FROM counted
        UNION ALL SELECT defteam, game_id, epa, false FROM counted
    )
)
SELECT g.team, g.game_id, count(DISTINCT s.game_id)::INT AS window_games,
       avg(epa) FILTER (attacking) AS offense_epa, avg((epa > 0)::INT) FILTER (attacking) AS offense_success,
       avg(epa) FILTER (NOT attacking) AS defense_epa, avg((epa > 0)::INT) FILTER (NOT attacking) AS defense_success
FROM (SELECT DISTINCT team, game_id, game_number FROM sides) g
LEFT JOIN sides s ON s.team = g.team AND s.game_number BETWEEN g.game_number - 3 AND g.game_number - 1
GROUP BY ALL
"""


def _normalize_text(column: str) -> str:
    return f"nullif(lower(trim(g.{column}, ' ')), '')"


def _context_sql(features_query: str) -> str:
    return f"""
    SELECT game_id, play_id,
           if(posteam_is_home, 1, -1) * {number("spread_line")} AS posteam_spread,
           {number("total_line")} AS total_line,
           {_normalize_text("location")} = 'neutral' AS neutral_site,
           {_normalize_text("roof")} IN ('dome', 'closed') AS indoors,
           {_normalize_text("surface")} AS surface,
           {number("g.temp")} AS "temp",
           {number("wind")} AS wind,
           regexp_matches({_normalize_text("weather")}, 'rain|snow|shower') AS precipitation
    FROM ({features_query}) LEFT JOIN games g USING (game_id)"""


GAME_CONTEXT = _context_sql(FEATURE_ROWS)

ELO_RATINGS = """
WITH RECURSIVE dated AS (SELECT *, dense_rank() OVER (ORDER BY season, week) AS step FROM games),
sides AS (
    SELECT step, home_team AS team, away_team AS opponent, result FROM dated
    UNION ALL SELECT step, away_team, home_team, -result FROM dated
),
ratings AS (
    SELECT DISTINCT 1 AS step, team, 1500::DOUBLE AS rating FROM sides
    UNION ALL
    SELECT r.step + 1, r.team,
           r.rating + coalesce(20 * avg((sign(s.result) + 1) / 2 - 1 / (1 + 10 ** ((o.rating - r.rating) / 400))), 0)
    FROM ratings r
    LEFT JOIN sides s ON s.step = r.step AND s.team = r.team AND s.opponent <> s.team
    LEFT JOIN ratings o ON o.team = s.opponent
    WHERE r.step < (SELECT max(step) FROM dated)
    GROUP BY r.step, r.team, r.rating
)
SELECT game_id, h.rating AS home_rating, a.rating AS away_rating,
       1 / (1 + 10 ** ((a.rating - h.rating) / 400)) AS home_expectation
FROM dated g
JOIN ratings h ON h.step = g.step AND h.team = g.home_team
JOIN ratings a ON a.step = g.step AND a.team = g.away_team
"""

_SCRIMMAGE_FEATURES = features_sql(f"({_SCRIMMAGE})")

ENRICHED_FEATURES = f"""
SELECT game_id, play_id, {FEATURE_LIST},
       if(posteam_is_home, home_rating, away_rating) AS posteam_rating,
       if(posteam_is_home, away_rating, home_rating) AS defteam_rating,
       posteam_spread, indoors, surface, "temp", wind, pass_rate, completion_rate, offense_epa, defense_epa_allowed
FROM ({_SCRIMMAGE_FEATURES})
JOIN ({_context_sql(_SCRIMMAGE_FEATURES)}) USING (game_id, play_id)
JOIN ({PLAY_MIX}) USING (game_id, play_id)
JOIN ({ROLLING_EPA}) USING (game_id, play_id)
LEFT JOIN ({COMPLETION_FORM}) USING (game_id, play_id)
LEFT JOIN ({ELO_RATINGS}) USING (game_id)
"""


def _point_in_time_mean(expression: str, window_size: int, condition: str) -> str:
    return f"""(
        SELECT avg({expression}) FROM (
            SELECT * FROM known WHERE {condition} AND (is_history OR reported_at < live.seen_at)
            ORDER BY is_history, reported_at DESC, report_id DESC, known.game_id DESC, known.play_id DESC LIMIT {window_size}
        )
    )"""


POINT_IN_TIME_FORM = f"""
WITH known AS MATERIALIZED (
    SELECT is_history, game_id, play_id, posteam, defteam, play_type, nullif(epa, 'NaN') AS epa, reported_at, report_id
    FROM (
        SELECT *, true AS is_history FROM ({MERGED_PLAYS})
        UNION ALL BY NAME
        SELECT *, false AS is_history FROM play_reports
        QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY reported_at, report_id) = 1
    )
    WHERE play_type IN ('run', 'pass') AND posteam <> ''
),
live AS MATERIALIZED (
    SELECT source, source_id, seen.game_id, play_id, seen_at, games.game_id AS schedule_id,
           if(posteam_is_home, home_team, away_team) AS offense, if(posteam_is_home, away_team, home_team) AS defense
    FROM (
        SELECT 'messages' AS source, message_id AS source_id, sent_at AS seen_at, game_id, play_id, posteam_is_home
        FROM ({MESSAGE_FEATURES})
        UNION ALL SELECT 'feed', poll_id, fetched_at, game_id, play_id, posteam_is_home FROM ({FIRST_SCORABLE_FEATURES})
    ) AS seen
    LEFT JOIN games ON seen.game_id = if(source = 'feed', feed_id, games.game_id)
    QUALIFY row_number() OVER (PARTITION BY source, source_id, play_id ORDER BY games.game_id) = 1
)
SELECT * EXCLUDE (offense, defense),
       {_point_in_time_mean("(play_type = 'pass')::INT", 10, "posteam = offense AND known.game_id = schedule_id")} AS pass_rate,
       {_point_in_time_mean("epa", 50, "posteam = offense")} AS offense_epa,
       {_point_in_time_mean("epa", 50, "defteam = defense")} AS defense_epa_allowed
FROM live
"""
