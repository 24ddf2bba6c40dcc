"""DuckDB SQL equivalents of :mod:`sideline.plans.history`, run against views named after the source tables."""

from sideline.schemas import (
    ALL_SEASONS_SCHEMA,
    FEATURES,
    PLAY_INPUTS,
    PLAY_KEY,
    PLAYS_SCHEMA,
)

INPUT_LIST = ", ".join(PLAY_INPUTS)
FEATURE_LIST = ", ".join(FEATURES)


def number(name: str) -> str:
    """Build a SQL expression that replaces NaN with null in a double.

    Avoids ``isnan`` because DuckDB may evaluate it from Parquet statistics, which omit NaN.
    """
    return f"CASE WHEN ({name})::VARCHAR NOT LIKE '%nan' THEN {name} END"


def _value(name: str) -> str:
    return number(name) if ALL_SEASONS_SCHEMA[name] == "double" else name


HAS_INPUTS = " AND ".join(f"({_value(name)}) IS NOT NULL" for name in PLAY_INPUTS)
HAS_CLOCK = "regexp_full_match(trim(time, ' '), '[0-9]{1,4}:[0-9]{1,4}')"
IS_SCORABLE = f"{HAS_INPUTS} AND {HAS_CLOCK}"
HAS_LABEL = " AND ".join(
    f"{name} IS NOT NULL" for name in [*PLAY_KEY, "posteam", "home_team", "result"]
)
OUTCOME = "CASE WHEN result = 0 THEN 0.5 WHEN (result > 0) = posteam_is_home THEN 1 WHEN result <> 0 THEN 0 END::DOUBLE"


def features_sql(plays_relation: str, *extra_columns: str) -> str:
    """Build SQL that selects the play key, features and ``extra_columns`` for scorable plays in ``plays_relation``."""
    return f"""
    SELECT {", ".join([*PLAY_KEY, *FEATURES, *extra_columns])}
    FROM (
        SELECT *,
               posteam = home_team AS posteam_is_home,
               if(posteam_is_home, total_home_score, total_away_score) AS posteam_score,
               if(posteam_is_home, total_away_score, total_home_score) AS defteam_score,
               posteam_score - defteam_score AS score_diff,
               60 * TRY_CAST(split_part(time, ':', 1) AS INT) + TRY_CAST(split_part(time, ':', 2) AS INT)
                   AS time_seconds,
               greatest(4 - qtr, 0) * 900 + time_seconds AS time_seconds_total
        FROM {plays_relation}
        WHERE {IS_SCORABLE}
    )"""


def _archive_value(name: str, data_type: str) -> str:
    if data_type in ("int", "bigint"):
        return (
            f"CASE WHEN {name} = trunc({name}) THEN TRY_CAST({name} AS {data_type}) END"
        )
    return _value(name)


ALL_SEASON_PLAYS = f"""
SELECT {", ".join(f"{_value(name)} AS {name}" for name in PLAYS_SCHEMA)}, NULL::VARCHAR AS weather FROM plays
UNION ALL
SELECT {", ".join(_archive_value(name, data_type) for name, data_type in ALL_SEASONS_SCHEMA.items())}
FROM (SELECT * FROM archive_plays UNION ALL BY NAME SELECT * FROM plays WHERE false)
"""

SEASON_COUNTS = f"""
SELECT season,
       count(*) AS row_count,
       count(DISTINCT game_id) AS game_count,
       {" + ".join(f"(count({name}) > 0)::INT" for name in ALL_SEASONS_SCHEMA)} AS filled_columns,
       count(*) FILTER ({HAS_INPUTS}) AS feature_input_rows,
       count(*) FILTER ({HAS_LABEL}) AS label_input_rows
FROM ({ALL_SEASON_PLAYS})
GROUP BY season
"""

FEATURE_ROWS = features_sql("plays")

_LABELLED_PLAYS = f"""
SELECT *,
       posteam = home_team AS posteam_is_home,
       {OUTCOME} AS win,
       CASE WHEN result = 0 THEN 0.5 WHEN result > 0 AND posteam_is_home THEN 1 ELSE 0 END::DOUBLE AS win_as_written
FROM plays
WHERE {HAS_LABEL}
"""

LABEL_ROWS = f"SELECT game_id, play_id, win, win_as_written FROM ({_LABELLED_PLAYS})"

TRAINING_SET = (
    f"SELECT * FROM ({FEATURE_ROWS}) JOIN ({LABEL_ROWS}) USING (game_id, play_id)"
)

WIN_RATE_BY_SITUATION = f"""
SELECT qtr,
       CASE sign(score_diff) WHEN 1 THEN 'leading' WHEN -1 THEN 'trailing' ELSE 'level' END AS standing,
       count(*) AS row_count,
       count(DISTINCT game_id) AS game_count,
       avg(win) AS win_rate
FROM ({TRAINING_SET})
GROUP BY ALL
"""

MERGED_PLAYS = f"""
SELECT game_id, play_id, {", ".join(f"max({_value(name)}) AS {name}" for name in PLAYS_SCHEMA if name not in PLAY_KEY)}
FROM plays
GROUP BY game_id, play_id
"""

PLAY_KEY_AUDIT = f"""
SELECT game_id, play_id,
       count(*) AS row_count,
       count(DISTINCT row({", ".join(map(_value, PLAYS_SCHEMA))})) AS version_count,
       count(*) FILTER ({IS_SCORABLE}) * count(*) FILTER ({HAS_LABEL}) AS training_rows
FROM plays
GROUP BY game_id, play_id
HAVING count(*) > 1
"""

_VIOLATIONS = {
    "game_id": "game_id = ''",
    "play_id": "false",
    "qtr": "qtr < 1",
    "time": f"NOT {HAS_CLOCK}",
    "total_home_score": "total_home_score < 0",
    "total_away_score": "total_away_score < 0",
    "home_team": "home_team = ''",
    "posteam": "posteam = ''",
    "down": "down NOT IN (1, 2, 3, 4)",
    "ydstogo": "ydstogo < 0",
    "yardline_100": f"{number('yardline_100')} NOT BETWEEN 1 AND 99",
    "posteam_timeouts_remaining": "posteam_timeouts_remaining NOT IN (0, 1, 2, 3)",
    "defteam_timeouts_remaining": "defteam_timeouts_remaining NOT IN (0, 1, 2, 3)",
    "location": "location NOT IN ('Home', 'Neutral')",
    "result": "false",
}

INPUT_QUALITY = " UNION ALL ".join(f"""
    SELECT season, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({_value(name)}) AS missing_rows, count(*) FILTER ({violation}) AS invalid_rows
    FROM plays
    GROUP BY season""" for name, violation in _VIOLATIONS.items())

LABEL_RULE_AUDIT = f"""
SELECT season, posteam_is_home,
       count(*) AS row_count,
       count(*) FILTER (win <> win_as_written) AS differing_rows,
       count(DISTINCT game_id) FILTER (win <> win_as_written) AS differing_games,
       avg(win) AS mean_win,
       avg(win_as_written) AS mean_win_as_written
FROM ({_LABELLED_PLAYS})
GROUP BY ALL
"""

MESSAGE_TEXT = f"to_json(struct_pack({INPUT_LIST}))::VARCHAR"

PUBLISHED_PLAYS = f"""
SELECT game_id AS message_key, rank() OVER (PARTITION BY game_id ORDER BY play_id) AS position,
       {MESSAGE_TEXT} AS value, {INPUT_LIST}
FROM plays
WHERE {HAS_INPUTS}
"""
