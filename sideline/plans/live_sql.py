"""DuckDB batch queries for the final tables of :mod:`sideline.plans.live`, run against views named after the source tables."""

from sideline.plans.feed_sql import (
    FIRST_SCORABLE_FEATURES,
    IS_FIRST_OCCURRENCE,
    LISTED_PLAYS,
)
from sideline.plans.history_sql import (
    FEATURE_LIST,
    HAS_CLOCK,
    HAS_INPUTS,
    INPUT_LIST,
    MESSAGE_TEXT,
    OUTCOME,
    features_sql,
    number,
)
from sideline.plans.serving_sql import ACCURACY, HOME_WIN_PROB, MSE, scoring_sql
from sideline.schemas import PLAY_INPUTS

_JSON_TYPES = {
    "int": "'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _extract_json_field(name: str, data_type: str) -> str:
    if data_type == "string":
        return f"body ->> '{name}' AS {name}"
    type_matches = f"json_type(body, '{name}') IN ({_JSON_TYPES[data_type]})"
    return f"if({type_matches}, TRY_CAST(body ->> '{name}' AS {data_type}), NULL) AS {name}"


DECODED_MESSAGES = f"""
WITH texts AS (SELECT *, try(decode(value)) AS text FROM play_messages),
bodies AS (SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS body FROM texts)
SELECT message_id, decode(key) AS message_key, "timestamp" AS sent_at, body IS NULL AS corrupt,
       {", ".join(_extract_json_field(name, data_type) for name, data_type in PLAY_INPUTS.items())}
FROM bodies
"""

MESSAGE_FEATURES = features_sql(f"({DECODED_MESSAGES})", "message_id", "sent_at")
_SCORED_MESSAGES = scoring_sql(MESSAGE_FEATURES)
_FIRST_SCORED_MESSAGES = f"""
SELECT * FROM ({_SCORED_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY sent_at, message_id) = 1
"""

MESSAGE_PREDICTIONS = f"SELECT message_id, game_id, play_id, {FEATURE_LIST}, win_prob FROM ({_SCORED_MESSAGES})"

HOURLY_COUNTS = f"""
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
       count(*) AS message_count,
       count(*) FILTER (corrupt) AS corrupt_count,
       count(*) FILTER (NOT corrupt AND NOT ({HAS_INPUTS})) AS incomplete_count,
       count(*) FILTER ({HAS_INPUTS} AND NOT {HAS_CLOCK}) AS bad_clock_count,
       count(*) FILTER ({HAS_INPUTS} AND {HAS_CLOCK}) AS scorable_count
FROM ({DECODED_MESSAGES})
GROUP BY ALL
"""

EXACT_TRACKED_PLAYS = f"""
SELECT sent_on, count(*) AS message_count, count(DISTINCT (game_id, play_id)) AS daily_plays,
       (sum(count(*) FILTER (is_first)) OVER (ORDER BY sent_on))::BIGINT AS tracked_plays
FROM (
    SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_on,
           row_number() OVER (PARTITION BY game_id, play_id ORDER BY sent_at) = 1 AS is_first
    FROM ({DECODED_MESSAGES})
    WHERE game_id IS NOT NULL AND play_id IS NOT NULL
)
GROUP BY sent_on
"""

UPSERTED_PLAYS = f"""
SELECT game_id, play_id, {FEATURE_LIST}, message_id, sent_at AS updated_at,
       count(*) OVER (PARTITION BY game_id, play_id) AS message_count
FROM ({MESSAGE_FEATURES})
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY sent_at DESC, message_id DESC) = 1
"""

GAME_BOARD = f"""
SELECT game_id, play_id, qtr, time_seconds, win_prob, {HOME_WIN_PROB} AS home_win_prob,
       count(*) OVER (PARTITION BY game_id) AS scored_messages,
       count(DISTINCT play_id) OVER (PARTITION BY game_id) AS tracked_plays
FROM ({_SCORED_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY play_id DESC, sent_at DESC, message_id DESC) = 1
"""

SWING_ALERTS = f"""
SELECT game_id, play_id, lag(play_id) OVER game AS previous_play_id,
       lag(home_win_prob) OVER game AS previous_home_win_prob, home_win_prob
FROM (SELECT *, {HOME_WIN_PROB} AS home_win_prob FROM ({_FIRST_SCORED_MESSAGES}))
WINDOW game AS (PARTITION BY game_id ORDER BY play_id)
QUALIFY abs(home_win_prob - previous_home_win_prob) > 0.1 + 1e-9
"""

WEEKLY_ACCURACY = f"""
SELECT season, week, count(*) AS row_count, {MSE} AS mse, {ACCURACY} AS accuracy
FROM (SELECT season, week, win_prob, {OUTCOME} AS win FROM ({_SCORED_MESSAGES}) JOIN games USING (game_id))
WHERE win IS NOT NULL
GROUP BY ALL
"""

BACKFILLED_PREDICTIONS = f"""
SELECT game_id, play_id, run_id, win_prob, predicted_at, false AS is_new FROM prediction_log
UNION ALL
SELECT game_id, play_id, scored_by, win_prob, sent_at, true
FROM ({_FIRST_SCORED_MESSAGES}) ANTI JOIN prediction_log USING (game_id, play_id)
"""

TEAM_TENDENCIES = f"""
WITH merged AS (
    SELECT posteam, game_id, play_id, max(play_type) AS play_type, max({number("epa")}) AS epa
    FROM plays
    WHERE play_type IN ('run', 'pass') AND posteam <> ''
    GROUP BY posteam, game_id, play_id
)
SELECT posteam, game_id, play_id,
       avg((play_type = 'run')::INT) OVER (team ROWS 9 PRECEDING) AS run_rate,
       avg((play_type = 'pass')::INT) OVER (team ROWS 9 PRECEDING) AS pass_rate,
       avg(epa) OVER (team ROWS 49 PRECEDING) AS offense_epa
FROM merged
WINDOW team AS (PARTITION BY posteam ORDER BY game_id, play_id)
QUALIFY lead(game_id) OVER team IS NULL
"""

FEED_PREDICTIONS = f"""
SELECT game_id, play_id, {FEATURE_LIST}, win_prob,
       strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d %H:%M:%S') AS prediction_timestamp
FROM ({scoring_sql(FIRST_SCORABLE_FEATURES)})
"""

FEED_STATUS = f"""
SELECT * REPLACE (coalesce(tracked_plays, 0) AS tracked_plays)
FROM (SELECT game_id, count(*) AS poll_count FROM feed_snapshots GROUP BY game_id)
LEFT JOIN (
    SELECT game_id, count(*) OVER (PARTITION BY game_id) AS tracked_plays, poll_id AS latest_poll_id,
           play_id AS latest_play_id, qtr AS latest_qtr, time_seconds AS latest_time_seconds,
           win_prob AS latest_win_prob
    FROM ({scoring_sql(FIRST_SCORABLE_FEATURES)})
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, poll_id DESC, position DESC) = 1
) USING (game_id)
"""

BRIDGED_MESSAGES = f"""
SELECT game_id AS message_key, poll_id, {MESSAGE_TEXT} AS value, {INPUT_LIST}
FROM ({LISTED_PLAYS})
WHERE {HAS_INPUTS}
QUALIFY {IS_FIRST_OCCURRENCE}
"""
