"""DuckDB SQL equivalents of :mod:`sideline.plans.feed`, run against views named after the source tables."""

import json

from sideline.plans.history_sql import (
    FEATURE_LIST,
    INPUT_LIST,
    IS_SCORABLE,
    MERGED_PLAYS,
    OUTCOME,
    features_sql,
)
from sideline.plans.serving_sql import scoring_sql

_TEAM_SCHEMA = {"id": "VARCHAR", "abbreviation": "VARCHAR"}
_PLAY_SCHEMA = dict.fromkeys(
    ["id", "sequenceNumber", "text", "description", "shortDescription"], "VARCHAR"
) | {
    "period": {"number": "INT"},
    "clock": {"displayValue": "VARCHAR"},
    "homeScore": "INT",
    "awayScore": "INT",
    "start": {
        "team": _TEAM_SCHEMA,
        "down": "INT",
        "distance": "INT",
        "yardLine": "INT",
    },
}
_GAME_SCHEMA = {
    "header": {
        "competitions": [
            {"competitors": [{"homeAway": "VARCHAR", "team": _TEAM_SCHEMA}]}
        ]
    },
    "drives": dict.fromkeys(["all", "previous"], [{"plays": [_PLAY_SCHEMA]}]),
}
_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"


def _strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _timeout_team(description: str) -> str:
    pattern = rf"(?i)^timeout{_WHITESPACE_PATTERN}+#[0-9]+{_WHITESPACE_PATTERN}+by{_WHITESPACE_PATTERN}+([a-z]{{2,4}})($|[^\p{{L}}\p{{N}}_])"
    return f"upper(nullif(regexp_extract({description}, '{pattern}', 1), ''))"


def _with_timeouts(plays_query: str, partition_key: str, order_key: str) -> str:
    """Build SQL that adds the period and each team's remaining timeouts to plays with ``qtr`` and ``charged_side``."""
    window_spec = f"PARTITION BY {partition_key} ORDER BY {order_key}"
    return f"""
    WITH filled AS (SELECT *, coalesce(last_value(qtr IGNORE NULLS) OVER ({window_spec}), 1) AS period FROM ({plays_query})),
    flagged AS (SELECT *, period >= 3 AND lag(period, 1, 1) OVER ({window_spec}) < 3 AS refill FROM filled),
    halved AS (SELECT *, sum(refill::INT) OVER ({window_spec}) AS half FROM flagged)
    SELECT *,
           greatest(0, 3 - count(*) FILTER (charged_side = 'home') OVER earlier)::INT AS home_timeouts_remaining,
           greatest(0, 3 - count(*) FILTER (charged_side = 'away') OVER earlier)::INT AS away_timeouts_remaining
    FROM halved
    WINDOW earlier AS (PARTITION BY {partition_key}, half ORDER BY {order_key} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


_VALIDATED_POLLS = f"""
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM feed_snapshots
),
parts AS (
    SELECT poll_id, game_id, fetched_at, http_status, json_type(body) AS body_type,
           json_transform(body, '{json.dumps({"gamepackageJSON": _GAME_SCHEMA})}').gamepackageJSON AS game
    FROM documents
),
lists AS (
    SELECT *,
           [c FOR c IN game.header.competitions[1].competitors IF c.team.id IS NOT NULL] AS competitors,
           coalesce(game.drives."all", game.drives.previous) AS drives
    FROM parts
),
contents AS (
    SELECT *,
           [c.team.id FOR c IN competitors IF c.homeAway = 'home'][-1] AS home_id,
           [c.team.id FOR c IN competitors IF c.homeAway = 'away'][-1] AS away_id,
           [play FOR play IN flatten([drive.plays FOR drive IN drives]) IF play IS NOT NULL] AS listed
    FROM lists
)
SELECT poll_id, game_id, fetched_at, competitors, home_id, away_id, listed,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN home_id IS NULL OR away_id IS NULL THEN 'no_teams'
            WHEN drives IS NULL THEN 'no_drives'
            WHEN len(listed) = 0 THEN 'no_plays' END AS reject_reason
FROM contents
"""

REJECTED_POLLS = f"""
SELECT poll_id, game_id, fetched_at, reject_reason FROM ({_VALIDATED_POLLS}) WHERE reject_reason IS NOT NULL
"""

_USABLE_POLLS = f"""
WITH usable AS MATERIALIZED (SELECT * FROM ({_VALIDATED_POLLS}) WHERE reject_reason IS NULL),
lookup AS (
    SELECT poll_id, upper(c.team.abbreviation) AS code, arg_max(c.team.id, place) AS team_id, min(place) AS first_place
    FROM (SELECT poll_id, unnest(competitors) AS c, generate_subscripts(competitors, 1) AS place FROM usable)
    WHERE c.team.abbreviation <> ''
    GROUP BY ALL
),
named AS (SELECT poll_id, team_id, arg_max(code, first_place) AS code FROM lookup GROUP BY ALL),
polls AS (
    SELECT u.*, coalesce(h.code, '') AS home_team, coalesce(a.code, '') AS away_team
    FROM usable u
    LEFT JOIN named h ON h.poll_id = u.poll_id AND h.team_id = u.home_id
    LEFT JOIN named a ON a.poll_id = u.poll_id AND a.team_id = u.away_id
)"""

POLL_TEAMS = f"""{_USABLE_POLLS}
SELECT poll_id, game_id, home_id, away_id, home_team, away_team, coalesce(entries, []) AS lookup
FROM polls
LEFT JOIN (SELECT poll_id, list_sort(list(code || '=' || team_id)) AS entries FROM lookup GROUP BY ALL) USING (poll_id)
"""

_CHARGED_PLAYS = f"""{_USABLE_POLLS},
listings AS (
    SELECT * EXCLUDE (competitors, listed), unnest(listed) AS play, generate_subscripts(listed, 1) AS place FROM polls
),
described AS (
    SELECT *,
           TRY_CAST(play.sequenceNumber AS DOUBLE) AS sequence_value,
           {_strip_whitespace("coalesce(nullif(play.text, ''), nullif(play.description, ''), play.shortDescription, '')")}
               AS description,
           {_timeout_team("description")} AS timeout_team
    FROM listings
)
SELECT d.*, play.period.number AS qtr, n.code AS posteam,
       (row_number() OVER (PARTITION BY d.poll_id ORDER BY if(isfinite(sequence_value), sequence_value, 0), place))::INT
           AS position,
       CASE if(timeout_team IS NULL, NULL, coalesce(l.team_id, play.start.team.id))
           WHEN home_id THEN 'home' WHEN away_id THEN 'away' END AS charged_side
FROM described d
LEFT JOIN lookup l ON l.poll_id = d.poll_id AND l.code = d.timeout_team
LEFT JOIN named n ON n.poll_id = d.poll_id AND n.team_id = play.start.team.id
"""

LISTED_PLAYS = f"""
SELECT poll_id, game_id, fetched_at, position, description, period, timeout_team, charged_side, qtr, home_team, posteam,
       home_timeouts_remaining, away_timeouts_remaining,
       play.id AS source_play_id,
       play.sequenceNumber AS sequence_number,
       play.text AS text,
       CASE WHEN regexp_full_match(play.id, '[0-9]{{1,18}}') THEN TRY_CAST(play.id AS BIGINT) END AS play_id,
       play.clock.displayValue AS time,
       play.homeScore::DOUBLE AS total_home_score,
       play.awayScore::DOUBLE AS total_away_score,
       play.start.down AS down,
       play.start.distance::DOUBLE AS ydstogo,
       play.start.yardLine::DOUBLE AS yardline_100,
       if(play.start.team.id = home_id, 'Home', 'Away') AS location,
       if(location = 'Home', home_timeouts_remaining, away_timeouts_remaining) AS posteam_timeouts_remaining,
       if(location = 'Home', away_timeouts_remaining, home_timeouts_remaining) AS defteam_timeouts_remaining
FROM ({_with_timeouts(_CHARGED_PLAYS, "poll_id", "position")})
"""

PLAY_LIST = f"SELECT poll_id, game_id, position, source_play_id, sequence_number, description FROM ({LISTED_PLAYS})"

TIMEOUTS = f"""
SELECT poll_id, position, period, timeout_team, charged_side, home_timeouts_remaining, away_timeouts_remaining
FROM ({LISTED_PLAYS})
"""

FLAT_PLAYS = (
    f"SELECT poll_id, position, source_play_id, {INPUT_LIST} FROM ({LISTED_PLAYS})"
)

_LATEST_LISTINGS = f"""
SELECT * FROM ({LISTED_PLAYS}) QUALIFY rank() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, poll_id DESC) = 1
"""

PREVIEW = f"""
SELECT game_id, position, sequence_number, qtr, text, home_timeouts_remaining, away_timeouts_remaining
FROM ({_LATEST_LISTINGS})
WHERE position <= 60
"""

CURRENT_PLAYS = f"""
SELECT {INPUT_LIST}, poll_id, position
FROM ({_LATEST_LISTINGS})
WHERE play_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY position) = 1
"""

TRAINING_ROWS = f"""
SELECT g.game_id, play_id, feed_id, {FEATURE_LIST}, {OUTCOME} AS win
FROM ({features_sql(f"({CURRENT_PLAYS})")}) f
JOIN (SELECT game_id, feed_id, result FROM games WHERE result IS NOT NULL) g ON g.feed_id = f.game_id
"""

IS_FIRST_OCCURRENCE = "row_number() OVER (PARTITION BY game_id, play_id ORDER BY fetched_at, poll_id, position) = 1"

FIRST_SCORABLE_FEATURES = f"""
SELECT * FROM ({features_sql(f"({LISTED_PLAYS})", "fetched_at", "poll_id", "position")}) QUALIFY {IS_FIRST_OCCURRENCE}
"""

POLL_PROGRESS = f"""
SELECT poll_id, game_id, coalesce(listed, 0) AS listed_plays, coalesce(listed - passed, 0) AS skipped_plays,
       coalesce(added, 0) AS new_plays,
       (sum(coalesce(added, 0)) OVER (PARTITION BY game_id ORDER BY fetched_at, poll_id))::BIGINT AS tracked_plays,
       latest_qtr, latest_time_seconds, latest_win_prob
FROM feed_snapshots
LEFT JOIN (
    SELECT poll_id, count(*) AS listed, count(*) FILTER ({IS_SCORABLE}) AS passed FROM ({LISTED_PLAYS}) GROUP BY poll_id
) USING (poll_id)
LEFT JOIN (
    SELECT poll_id, count(*) AS added, arg_max(qtr, position) AS latest_qtr,
           arg_max(time_seconds, position) AS latest_time_seconds, arg_max(win_prob, position) AS latest_win_prob
    FROM ({scoring_sql(FIRST_SCORABLE_FEATURES)})
    GROUP BY poll_id
) USING (poll_id)
"""

SCORING_DELAYS = f"""
SELECT game_id, count(*) AS listed_plays, count(*) FILTER (delay > 0) AS delayed_plays,
       count(*) - count(delay) AS unscored_plays, avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT game_id, epoch(min(fetched_at) FILTER ({IS_SCORABLE}) - min(fetched_at)) AS delay
    FROM ({LISTED_PLAYS})
    WHERE play_id IS NOT NULL
    GROUP BY game_id, play_id
)
GROUP BY game_id
"""

_COMPARED_COLUMNS = "description qtr time total_home_score total_away_score posteam down ydstogo yardline_100".split()

REVISIONS = f"""
WITH listed AS MATERIALIZED ({LISTED_PLAYS}),
successions AS (
    SELECT poll_id, lag(poll_id) OVER (PARTITION BY game_id ORDER BY fetched_at, poll_id) AS previous_poll_id
    FROM (SELECT DISTINCT poll_id, game_id, fetched_at FROM listed)
),
versions AS (
    SELECT * FROM listed WHERE source_play_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_id, source_play_id ORDER BY position) = 1
),
compared AS (
    SELECT s.poll_id, a.source_play_id, a.game_id, s.previous_poll_id,
           if(b.poll_id IS NULL, 'withdrawn', 'edited') AS change,
           [{", ".join(f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)" for name in _COMPARED_COLUMNS)}] AS differing
    FROM successions s
    JOIN versions a ON a.poll_id = s.previous_poll_id
    LEFT JOIN versions b ON b.poll_id = s.poll_id AND b.source_play_id = a.source_play_id
)
SELECT * EXCLUDE differing, if(change = 'edited', list_sort(list_distinct(differing)), []) AS changed_columns
FROM compared
WHERE change = 'withdrawn' OR len(list_distinct(differing)) > 0
"""

OUTAGES = f"""
WITH marked AS (
    SELECT poll_id, game_id, fetched_at, reject_reason,
           row_number() OVER polled AS place, lead(fetched_at) OVER polled AS next_fetch
    FROM ({_VALIDATED_POLLS})
    WINDOW polled AS (PARTITION BY game_id ORDER BY fetched_at, poll_id)
),
failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY game_id ORDER BY place) AS stretch
    FROM marked
    WHERE reject_reason <> 'no_plays'
)
SELECT arg_min(poll_id, place) AS first_poll_id, game_id, min(fetched_at) AS started_at, count(*) AS failed_polls,
       list_sort(list(DISTINCT reject_reason)) AS reasons, last(next_fetch ORDER BY place) AS recovered_at
FROM failures
GROUP BY game_id, stretch
"""

_CHARGED_HISTORY = f"""
SELECT *, {_timeout_team(_strip_whitespace("play_text"))} AS word,
       CASE WHEN word IS NULL THEN NULL
            WHEN word = home_team THEN 'home' WHEN word = away_team THEN 'away'
            WHEN posteam = home_team THEN 'home' WHEN posteam = away_team THEN 'away' END AS charged_side
FROM ({MERGED_PLAYS})
"""

TIMEOUT_BACKTEST = f"""
SELECT season, period, count(*) AS compared_rows,
       count(*) FILTER (
           [posteam_timeouts_remaining, defteam_timeouts_remaining] <> if(posteam = home_team,
               [home_timeouts_remaining, away_timeouts_remaining], [away_timeouts_remaining, home_timeouts_remaining])
       ) AS mismatched_rows
FROM ({_with_timeouts(_CHARGED_HISTORY, "game_id", "play_id")})
WHERE posteam IS NOT NULL AND home_team IS NOT NULL
  AND posteam_timeouts_remaining IS NOT NULL AND defteam_timeouts_remaining IS NOT NULL
GROUP BY ALL
"""
