"""Schemas of the tables that the library reads and writes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

PLAY_KEY = ["game_id", "play_id"]

# Columns that every source, historical or live, must provide to score a play.
PLAY_INPUTS = {
    "game_id": "string",
    "play_id": "bigint",
    "qtr": "int",
    "time": "string",
    "total_home_score": "double",
    "total_away_score": "double",
    "home_team": "string",
    "posteam": "string",
    "down": "int",
    "ydstogo": "double",
    "yardline_100": "double",
    "posteam_timeouts_remaining": "int",
    "defteam_timeouts_remaining": "int",
    "location": "string",
}

# Columns required to label a play.
LABEL_INPUTS = ["game_id", "play_id", "posteam", "home_team", "result"]

# The 13 features, in the order used by the feature table and model inputs.
NUMERIC_FEATURES = {
    "qtr": "int",
    "posteam_score": "double",
    "defteam_score": "double",
    "score_diff": "double",
    "down": "int",
    "ydstogo": "double",
    "yardline_100": "double",
    "posteam_timeouts_remaining": "int",
    "defteam_timeouts_remaining": "int",
    "time_seconds": "int",
    "time_seconds_total": "int",
}
CATEGORICAL_FEATURES = {"posteam_is_home": "boolean", "location": "string"}
FEATURES = NUMERIC_FEATURES | CATEGORICAL_FEATURES
FEATURE_TABLE_SCHEMA = {"game_id": "string", "play_id": "bigint"} | FEATURES

# Current schema of the season files. The legacy schema has a subset of these columns, plus weather.
PLAYS_SCHEMA = {
    "game_id": "string",
    "play_id": "bigint",
    "season": "int",
    "week": "int",
    "home_team": "string",
    "away_team": "string",
    "posteam": "string",
    "defteam": "string",
    "qtr": "int",
    "time": "string",
    "down": "int",
    "ydstogo": "double",
    "yardline_100": "double",
    "total_home_score": "double",
    "total_away_score": "double",
    "posteam_timeouts_remaining": "int",
    "defteam_timeouts_remaining": "int",
    "location": "string",
    "result": "int",
    "drive": "int",
    "play_type": "string",
    "yards_gained": "double",
    "complete_pass": "int",
    "qb_hit": "int",
    "touchdown": "int",
    "passer_id": "string",
    "epa": "double",
    "play_text": "string",
}
ALL_SEASONS_SCHEMA = PLAYS_SCHEMA | {"weather": "string"}

MESSAGES_SCHEMA = {
    "message_id": "bigint",
    "key": "binary",
    "value": "binary",
    "timestamp": "timestamp",
}

SNAPSHOTS_SCHEMA = {
    "poll_id": "bigint",
    "game_id": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "payload": "string",
}

PREDICTION_LOG_SCHEMA = {
    "game_id": "string",
    "play_id": "bigint",
    "run_id": "string",
    "win_prob": "double",
    "predicted_at": "timestamp",
}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, required_cols: Iterable[str], purpose: str) -> None:
    """Fail fast if required columns are missing, listing all of them in the error."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{purpose} needs columns that are absent: {', '.join(missing_cols)}"
        )
