"""Incremental updates of each team's rolling tendencies as play files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.operators.tendencies import (
    compute_latest_tendencies,
    select_tendency_inputs,
)
from sideline.schemas import PLAYS_SCHEMA
from sideline.sources.keyed_table import KeyedTable
from sideline.sources.tables import stream_table
from sideline.streaming.runner import Pace, resolve_checkpoint_path, run_batches

TENDENCIES_SCHEMA = {
    "posteam": "string",
    "game_id": "string",
    "play_id": "bigint",
    "run_rate": "double",
    "pass_rate": "double",
    "offense_epa": "double",
}
TEAM_STATE_SCHEMA = TENDENCIES_SCHEMA | {
    "recent": "array<struct<game_id string, play_id bigint, is_run boolean, epa double>>"
}


def keep_team_tendencies(
    spark: SparkSession,
    plays: str,
    output: str,
    checkpoint: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain one row per team with its run rate, pass rate and expected points added over its most recent plays."""
    state_table = KeyedTable(spark, output, TEAM_STATE_SCHEMA, ["posteam"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.merge(batch_id, compute_latest_tendencies(batch_df), _merge_states)

    play_stream = select_tendency_inputs(
        stream_table(spark, plays, PLAYS_SCHEMA, pace.files_per_batch)
    )
    run_batches(
        play_stream, process_batch, resolve_checkpoint_path(output, checkpoint), pace
    )
    return state_table.read().select(*TENDENCIES_SCHEMA)


def _merge_states(states: DataFrame) -> DataFrame:
    return compute_latest_tendencies(states.select("posteam", F.inline("recent")))
