"""Test data builders for plays, polls, messages and models. All teams, games and plays are fictional."""

import json
import os
import time
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sideline.models.forest import Forest
from sideline.models.model import Model
from sideline.models.registry import DEFAULT_EXPERIMENT, Registry, Run
from sideline.operators.features import build_features
from sideline.schemas import FEATURES, PLAY_INPUTS, PLAYS_SCHEMA, Schema
from sideline.sources.tables import create_small_dataframe

Record = dict[str, Any]

KICKOFF = datetime(2024, 9, 8, 17, tzinfo=UTC)
HOME_ID, AWAY_ID = "1", "2"

GAMES_SCHEMA = {
    "game_id": "string",
    "season": "int",
    "week": "int",
    "home_team": "string",
    "away_team": "string",
    "location": "string",
    "result": "int",
    "spread_line": "double",
    "total_line": "double",
    "roof": "string",
    "surface": "string",
    "temp": "double",
    "wind": "double",
    "weather": "string",
    "feed_id": "string",
}
TREE_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "leaf_value": pa.float64(),
    }
)


def make_play(play_id: int = 1, **changes: Any) -> Record:
    """Build a complete run play by the home team, which leads by three and goes on to win."""
    return {
        "game_id": "2020_01_ELK_OWL",
        "play_id": play_id,
        "season": 2020,
        "week": 1,
        "home_team": "OWL",
        "away_team": "ELK",
        "posteam": "OWL",
        "defteam": "ELK",
        "qtr": 1,
        "time": "15:00",
        "down": 1,
        "ydstogo": 10.0,
        "yardline_100": 75.0,
        "total_home_score": 10.0,
        "total_away_score": 7.0,
        "posteam_timeouts_remaining": 3,
        "defteam_timeouts_remaining": 3,
        "location": "Home",
        "result": 3,
        "drive": 1,
        "play_type": "run",
    } | changes


def make_plays_df(spark: SparkSession, *records: Record) -> DataFrame:
    """Create a DataFrame of historical plays from the records."""
    return create_small_dataframe(spark, records, PLAYS_SCHEMA)


def make_game(
    game_id: str, home_team: str, away_team: str, result: int | None, **changes: Any
) -> Record:
    """Build a schedule record without betting lines or playing conditions."""
    teams = {"home_team": home_team, "away_team": away_team}
    return {
        "game_id": game_id,
        "season": 2020,
        "week": 1,
        **teams,
        "result": result,
    } | changes


def feed_play(
    number: int, period: int | None = 1, team: str | None = HOME_ID, **changes: Any
) -> Record:
    """Build a complete play in the feed format, with ``number`` as both its ID and its sequence number."""
    return {
        "id": str(number),
        "sequenceNumber": str(number),
        "period": {"number": period},
        "clock": {"displayValue": "12:00"},
        "homeScore": 7,
        "awayScore": 0,
        "start": {"team": {"id": team}, "down": 1, "distance": 10, "yardLine": 75},
        "text": "A run up the middle.",
    } | changes


def make_competitor(side: str, team_id: str | None, abbreviation: str | None) -> Record:
    """Build a team entry for a game document's header."""
    return {"homeAway": side, "team": {"id": team_id, "abbreviation": abbreviation}}


def make_game_document(
    *plays: Record,
    competitors: Sequence[Record] | None = None,
    drives: Record | None = None,
) -> str:
    """Build a JSON game document. Defaults to OWL (home) against ELK, with all plays in a single drive."""
    default_competitors = [
        make_competitor("home", HOME_ID, "OWL"),
        make_competitor("away", AWAY_ID, "ELK"),
    ]
    header = {
        "competitions": [
            {"competitors": default_competitors if competitors is None else competitors}
        ]
    }
    drives_payload = {"previous": [{"plays": plays}]} if drives is None else drives
    return json.dumps({"gamepackageJSON": {"header": header, "drives": drives_payload}})


def make_poll(poll_id: int, payload: str | None, **changes: Any) -> Record:
    """Build a successful poll, fetched ``poll_id`` minutes after kickoff."""
    fetched_at = KICKOFF + timedelta(minutes=poll_id)
    response = {"http_status": 200, "payload": payload}
    return (
        {"poll_id": poll_id, "game_id": "77", "fetched_at": fetched_at}
        | response
        | changes
    )


def make_message(
    message_id: int, body: Record | bytes | None, **changes: Any
) -> Record:
    """Build a message from a play's inputs or raw bytes, sent ``message_id`` seconds after kickoff."""
    if isinstance(body, dict):
        body = json.dumps({name: body[name] for name in PLAY_INPUTS}).encode()
    sent_at = KICKOFF + timedelta(seconds=message_id)
    return {
        "message_id": message_id,
        "key": None,
        "value": body,
        "timestamp": sent_at,
    } | changes


def make_forest(*trees: Sequence[Record]) -> Forest:
    """Build a forest from serialized trees."""
    return Forest.from_trees(pa.array(trees, pa.list_(TREE_NODE_TYPE)))


def make_stump(
    low: float = 0.25, high: float = 0.75, feature: str = "score_diff"
) -> Forest:
    """Build a decision stump that predicts ``high`` when the feature is above 0 and ``low`` otherwise."""
    root = {"feature": feature, "threshold": 0.0, "left_child": 1, "right_child": 2}
    return make_forest([root, {"leaf_value": low}, {"leaf_value": high}])


def register_run(
    registry: Registry,
    model: Model | None,
    experiment: str = DEFAULT_EXPERIMENT,
    **metrics: float | None,
) -> Run:
    """Register a run with the given metrics and save its model, if any."""
    run = Run(experiment, {}, metrics)
    if model:
        registry.save_model(
            run.run_id,
            model,
            build_features(make_plays_df(registry.spark, make_play())).select(
                *FEATURES
            ),
        )
    registry.record([run])
    return run


def land_records(
    spark: SparkSession,
    landing_dir: Path,
    records: Sequence[Mapping[str, Any]],
    schema: Schema,
) -> str:
    """Write the records to ``landing_dir`` as one Parquet file and return the directory path."""
    return land_table(
        landing_dir, create_small_dataframe(spark, records, schema).toArrow()
    )


def land_table(landing_dir: Path, table: pa.Table) -> str:
    """Write one file to ``landing_dir``. Its mtime is one second after the previous file's, so streams read them in order."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    existing_mtimes = [path.stat().st_mtime for path in landing_dir.iterdir()]
    path = landing_dir / f"part-{len(existing_mtimes):04d}.parquet"
    mtime = max(existing_mtimes, default=time.time() - 3600) + 1
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(table, temp_path)
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(path)
    return str(landing_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    tuples = map(tuple, df.select(*columns).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str, by: str) -> list:
    """Collect the values of ``column``, sorted by the ``by`` column."""
    return [value for _, value in collect_rows(df, by, column)]
