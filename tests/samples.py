"""Helpers that write modified copies of the sample tables. All corruption is synthetic and for testing only."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Non-nullable columns by table.
NON_NULL_COLUMNS = {
    "plays": ["game_id", "play_id", "season"],
    "archive_plays": ["game_id", "play_id", "season"],
    "games": ["game_id", "season", "week", "home_team", "away_team"],
    "play_messages": ["message_id", "timestamp"],
    "feed_snapshots": ["poll_id", "game_id", "fetched_at"],
    "prediction_log": ["game_id", "play_id", "run_id", "predicted_at"],
    "play_reports": ["game_id", "play_id", "report_id", "reported_at"],
    "model_runs": ["run_id", "experiment", "started_at", "status"],
}
UNCORRUPTED_TABLES = ["eval_rows", "model_trees"]
TABLES_ALLOWING_DUPLICATES = ["plays", "archive_plays", "prediction_log"]
REGISTRY_TABLES = ["model_runs", "model_trees"]

CORRUPTION_RATE = 0.02
DUPLICATE_RATE = 0.05
PLAY_IDS_PER_GAME = 10_000
FUZZ_TOKENS = [
    b"",
    b" ",
    b"\n",
    b"\x00",
    *b'" , : { } [ ] {} [] 0 7 . - e null true NaN \\ \xff \xc3\xa9'.split(),
]


def make_corrupted_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting missing values, exact and conflicting duplicates, and skew on one game_id."""
    rng = np.random.default_rng(7)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet")
        for name in [*NON_NULL_COLUMNS, *UNCORRUPTED_TABLES]
    }
    for name, table in _inject_game_skew(tables).items():
        if name in TABLES_ALLOWING_DUPLICATES:
            table = _inject_duplicates(
                _inject_missing_values(
                    _inject_duplicates(table, rng), NON_NULL_COLUMNS[name], rng
                ),
                rng,
            )
        elif name in NON_NULL_COLUMNS:
            table = _inject_missing_values(table, NON_NULL_COLUMNS[name], rng)
        pq.write_table(
            table.take(rng.permutation(table.num_rows)), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def make_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Write schema-only copies of the tables. The model registry tables keep their rows."""
    for name in [*NON_NULL_COLUMNS, *UNCORRUPTED_TABLES]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in REGISTRY_TABLES else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def fuzz_json(payload: bytes, count: int) -> list[bytes]:
    """Return variants of a JSON payload, each with a few bytes deleted, replaced or inserted."""
    rng, variants = np.random.default_rng(11), []
    for _ in range(count):
        variant = payload
        for _ in range(rng.integers(1, 3)):
            start = rng.integers(len(variant))
            variant = (
                variant[:start]
                + FUZZ_TOKENS[rng.integers(len(FUZZ_TOKENS))]
                + variant[start + rng.integers(3) :]
            )
        variants.append(variant)
    return variants


def _replace_where(
    table: pa.Table, column: str, mask: object, value: object
) -> pa.Table:
    values = pc.if_else(mask, value, table[column]).cast(table[column].type)
    return table.set_column(table.column_names.index(column), column, values)


def _inject_missing_values(
    table: pa.Table, non_null_columns: list[str], rng: np.random.Generator
) -> pa.Table:
    for field in table.schema:
        missing_values = [
            None,
            *{pa.float64(): [np.nan], pa.string(): [""]}.get(field.type, []),
        ]
        for value in missing_values if field.name not in non_null_columns else []:
            mask = rng.random(table.num_rows) < CORRUPTION_RATE / len(missing_values)
            table = _replace_where(
                table, field.name, mask, pa.scalar(value, field.type)
            )
    return table


def _inject_duplicates(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    return pa.concat_tables(
        [table, table.filter(rng.random(table.num_rows) < DUPLICATE_RATE)]
    )


def _inject_game_skew(tables: dict[str, pa.Table]) -> dict[str, pa.Table]:
    """Create a hot key by merging every third game into one, with a single offense, defense and passer."""
    merged_game_ids = tables["plays"]["game_id"].unique().sort()[::3]
    for name in ("plays", "prediction_log"):
        table = tables[name]
        game_index = pc.index_in(table["game_id"], merged_game_ids)
        overrides = {
            "game_id": merged_game_ids[0],
            "play_id": pc.add(
                table["play_id"], pc.multiply(game_index, PLAY_IDS_PER_GAME)
            ),
        }
        if name == "plays":
            overrides |= {"posteam": "VOR", "defteam": "VORN", "passer_id": "P-1"}
        for column, value in overrides.items():
            table = _replace_where(table, column, game_index.is_valid(), value)
        tables[name] = table
    snapshots = tables["feed_snapshots"]
    merged_game_ids = snapshots["game_id"].unique().sort()[::3]
    return tables | {
        "feed_snapshots": _replace_where(
            snapshots,
            "game_id",
            pc.is_in(snapshots["game_id"], merged_game_ids),
            merged_game_ids[0],
        )
    }
