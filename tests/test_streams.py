"""Streams give the same tables however their input is cut into batches, and across stops and replays.

The broken messages and polls here are made up for the tests.
"""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from sideline.jobs.history import publish_plays
from sideline.jobs.scoring import catch_up_predictions
from sideline.operators.messages import decode_messages
from sideline.plans import feed_sql, live_sql
from sideline.schemas import (
    MESSAGES_SCHEMA,
    PLAY_INPUTS,
    PLAYS_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    SNAPSHOTS_SCHEMA,
)
from sideline.sources.channels import MessageFolder
from sideline.sources.keyed_table import COMPACTION_FACTOR
from sideline.sources.scratch import cached
from sideline.sources.tables import stream_table, table_path
from sideline.streaming import accuracy, feed, monitors, tendencies, topic
from sideline.streaming.runner import CATCH_UP, Pace, run_batches
from tests.builders import (
    GAMES_SCHEMA,
    KICKOFF,
    make_game_document,
    feed_play,
    make_game,
    land_records,
    land_table,
    make_message,
    make_play,
    make_poll,
    collect_rows,
)
from tests.comparison import assert_matches_sql, run_sql

ONE_FILE_PER_BATCH = Pace(max_cycles=1, files_per_batch=1)

# For each job: the table that it follows, the further paths that it takes, and its final table in SQL.
JOBS = {
    topic.land_messages: ("play_messages", [], live_sql.DECODED_MESSAGES),
    topic.score_messages: ("play_messages", ["registry"], live_sql.MESSAGE_PREDICTIONS),
    topic.upsert_plays: ("play_messages", [], live_sql.UPSERTED_PLAYS),
    topic.keep_game_board: ("play_messages", ["registry"], live_sql.GAME_BOARD),
    topic.keep_swing_alerts: ("play_messages", ["registry"], live_sql.SWING_ALERTS),
    monitors.count_messages: ("play_messages", [], live_sql.HOURLY_COUNTS),
    accuracy.monitor_accuracy: (
        "play_messages",
        ["games", "registry"],
        live_sql.WEEKLY_ACCURACY,
    ),
    feed.score_feed: ("feed_snapshots", ["registry"], live_sql.FEED_PREDICTIONS),
    feed.mirror_feed: ("feed_snapshots", [], feed_sql.CURRENT_PLAYS),
    tendencies.keep_team_tendencies: ("plays", [], live_sql.TEAM_TENDENCIES),
}


def run_interrupted(
    job: Callable[[str, str], DataFrame], rows: pa.Table, folder: Path
) -> DataFrame:
    """Deliver the rows in three files. The job stops after the second as if it had died before noting that batch."""
    source = folder / "source"
    checkpoint = folder / "checkpoint"
    size = rows.num_rows // 3
    land_table(source, rows[:size])
    job(land_table(source, rows[size : 2 * size]), str(checkpoint))
    for note in ("1", ".1.crc"):
        (checkpoint / "commits" / note).unlink()
    return job(land_table(source, rows[2 * size :]), str(checkpoint))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffled_batches_and_a_replay_give_the_batch_result(
    spark, dirty_data, tmp_path, job
):
    table, needs, sql = JOBS[job]
    paths = [
        {"registry": dirty_data, "games": table_path(dirty_data, "games")}[name]
        for name in needs
    ]

    def run(source: str, checkpoint: str) -> DataFrame:
        return job(
            spark,
            source,
            *paths,
            str(tmp_path / "output"),
            checkpoint=checkpoint,
            pace=ONE_FILE_PER_BATCH,
        )

    assert_matches_sql(
        run_interrupted(run, pq.read_table(table_path(dirty_data, table)), tmp_path),
        sql,
        dirty_data,
    )
    if job is feed.score_feed:
        assert_matches_sql(
            feed.status_table(spark, str(tmp_path / "output")).read(),
            live_sql.FEED_STATUS,
            dirty_data,
        )


@pytest.mark.parametrize(
    "job", [monitors.count_messages, topic.upsert_plays], ids=lambda job: job.__name__
)
def test_a_stream_runs_on_past_a_compaction_of_its_table(
    spark, small_data, tmp_path, job
):
    messages = pq.read_table(table_path(small_data, "play_messages"))
    files = COMPACTION_FACTOR + 1
    for number in range(files):
        source = land_table(tmp_path / "topic", messages[number::files])
    assert_matches_sql(
        job(spark, source, str(tmp_path / "output"), pace=ONE_FILE_PER_BATCH),
        JOBS[job][2],
        small_data,
    )


def test_the_bridge_publishes_each_play_once_across_a_replay(
    spark, dirty_data, tmp_path
):
    folder = MessageFolder(str(tmp_path / "topic"))

    def run(source: str, checkpoint: str) -> DataFrame:
        return feed.bridge_feed(
            spark,
            source,
            folder.path,
            str(tmp_path / "ledger"),
            (),
            checkpoint,
            ONE_FILE_PER_BATCH,
        )

    polls = pq.read_table(table_path(dirty_data, "feed_snapshots"))
    run_interrupted(
        run,
        polls.sort_by([("fetched_at", "ascending"), ("poll_id", "ascending")]),
        tmp_path,
    )
    expected = f"SELECT {', '.join(PLAY_INPUTS)} FROM ({live_sql.BRIDGED_MESSAGES})"
    assert_matches_sql(
        decode_messages(folder.read(spark)).select(*PLAY_INPUTS), expected, dirty_data
    )


def test_the_bridge_orders_a_shuffled_backlog_and_survives_a_failed_send(
    spark, small_data, tmp_path, monkeypatch
):
    polls = pq.read_table(table_path(small_data, "feed_snapshots")).sort_by(
        [("fetched_at", "descending")]
    )
    for number in range(3):
        source = land_table(tmp_path / "polls", polls[number::3])
    folder = str(tmp_path / "topic")
    write = DataFrameWriter.parquet

    def write_and_die(writer: DataFrameWriter, path: str) -> None:
        write(writer, path)
        if path.startswith(folder):
            raise OSError("the job died after writing its messages")

    def received() -> DataFrame:
        return topic.land_messages(
            spark, folder, str(tmp_path / "reader"), pace=CATCH_UP
        ).select(*PLAY_INPUTS)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(DataFrameWriter, "parquet", write_and_die)
        feed.bridge_feed(
            spark, source, folder, str(tmp_path / "ledger"), pace=ONE_FILE_PER_BATCH
        )
    assert received().isEmpty()
    feed.bridge_feed(
        spark, source, folder, str(tmp_path / "ledger"), pace=ONE_FILE_PER_BATCH
    )
    assert_matches_sql(
        received(),
        f"SELECT {', '.join(PLAY_INPUTS)} FROM ({live_sql.BRIDGED_MESSAGES})",
        small_data,
    )


def test_a_stream_begun_on_one_file_widens_with_its_batches_and_defers_a_backlog(
    spark, tmp_path
):
    stream = stream_table(
        spark,
        land_records(
            spark, tmp_path / "topic", [make_message(0, make_play())], MESSAGES_SCHEMA
        ),
        MESSAGES_SCHEMA,
        4,
    )
    batches = []

    def note(batch: DataFrame, _batch_id: int) -> None:
        batches.append((batch.count(), batch.rdd.getNumPartitions()))

    run_batches(stream, note, str(tmp_path / "checkpoint"), CATCH_UP)
    for number in range(1, 7):
        land_records(
            spark,
            tmp_path / "topic",
            [make_message(number, make_play())],
            MESSAGES_SCHEMA,
        )
    run_batches(stream, note, str(tmp_path / "checkpoint"), CATCH_UP)
    assert batches == [(1, 1), (4, 4), (2, 2)]


def test_estimates_of_tracked_plays_stay_close_across_a_replay(
    spark, dirty_data, tmp_path
):
    def run(source: str, checkpoint: str) -> DataFrame:
        return monitors.estimate_tracked_plays(
            spark, source, str(tmp_path / "output"), checkpoint, ONE_FILE_PER_BATCH
        )

    result = run_interrupted(
        run, pq.read_table(table_path(dirty_data, "play_messages")), tmp_path
    )
    exact = sorted(
        tuple(row.values())
        for row in run_sql(live_sql.EXACT_TRACKED_PLAYS, dirty_data).to_pylist()
    )
    estimated = collect_rows(result, *result.columns)
    assert [day[:2] for day in estimated] == [day[:2] for day in exact]
    assert [day[2:] for day in estimated] == [
        pytest.approx(day[2:], rel=0.05, abs=3) for day in exact
    ]


def test_published_plays_can_be_scored_live(spark, stump_registry, tmp_path):
    plays = land_records(
        spark,
        tmp_path / "plays",
        [make_play(1), make_play(2, posteam="ELK"), make_play(3, down=None)],
        PLAYS_SCHEMA,
    )
    publish_plays(spark, plays, str(tmp_path / "topic"))
    twice = Pace(interval_seconds=0, max_cycles=2)
    scored = topic.score_messages(
        spark,
        str(tmp_path / "topic"),
        stump_registry,
        str(tmp_path / "output"),
        pace=twice,
    )
    assert collect_rows(scored, "play_id", "win_prob") == [(1, 0.75), (2, 0.25)]


def test_a_batch_of_skipped_messages_is_reported_and_adds_no_rows(
    spark, stump_registry, tmp_path, caplog
):
    source = land_records(
        spark,
        tmp_path / "topic",
        [make_message(1, b"{"), make_message(2, make_play(time="--"))],
        MESSAGES_SCHEMA,
    )
    with caplog.at_level(logging.INFO, "sideline"):
        assert topic.score_messages(
            spark, source, stump_registry, str(tmp_path / "output"), pace=CATCH_UP
        ).isEmpty()
    assert (
        "scored 0 of 2 messages; skipped 1 corrupt, 0 incomplete, 1 with a bad clock"
        in caplog.text
    )


def test_corrupt_messages_keep_their_bytes(spark, tmp_path):
    source = land_records(
        spark,
        tmp_path / "topic",
        [make_message(1, b"\xff{"), make_message(2, make_play())],
        MESSAGES_SCHEMA,
    )
    topic.land_messages(spark, source, str(tmp_path / "output"), pace=CATCH_UP)
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "output" / "corrupt")), "message_id", "value"
    ) == [(1, b"\xff{")]


def test_a_stream_without_a_limit_takes_in_new_files_until_it_is_stopped(
    spark, stump_registry, tmp_path
):
    source = tmp_path / "topic"
    output = tmp_path / "output"
    source.mkdir()
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            topic.score_messages,
            spark,
            str(source),
            stump_registry,
            str(output),
            pace=Pace(0.1),
        )
        deadline = time.monotonic() + 60
        for batch_id in range(2):
            land_records(
                spark,
                source,
                [make_message(batch_id, make_play(batch_id))],
                MESSAGES_SCHEMA,
            )
            while (
                not (output / "_checkpoint" / "commits" / str(batch_id)).exists()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
        assert collect_rows(job.result(), "play_id") == [(0,), (1,)]


def test_a_feed_play_is_scored_once_as_of_its_first_complete_poll(
    spark, stump_registry, tmp_path
):
    deliveries = [
        [
            make_poll(1, make_game_document(feed_play(1), feed_play(2, clock=None))),
            make_poll(5, make_game_document(feed_play(1)), game_id="88"),
        ],
        [
            make_poll(2, "<html>"),
            make_poll(
                4,
                make_game_document(
                    feed_play(1, homeScore=0), feed_play(2), feed_play(3)
                ),
            ),
        ],
        [make_poll(3, make_game_document(feed_play(2, homeScore=0)))],
    ]
    for polls in deliveries:
        source = land_records(spark, tmp_path / "polls", polls, SNAPSHOTS_SCHEMA)
    output = str(tmp_path / "output")
    scored = feed.score_feed(
        spark, source, stump_registry, output, games=["77"], pace=ONE_FILE_PER_BATCH
    )
    assert collect_rows(
        scored, "game_id", "play_id", "win_prob", "prediction_timestamp"
    ) == [
        ("77", 1, 0.75, "2024-09-08 17:01:00"),
        ("77", 2, 0.25, "2024-09-08 17:03:00"),
        ("77", 3, 0.75, "2024-09-08 17:04:00"),
    ]
    progress = feed.progress_table(spark, output).read()
    assert collect_rows(progress, *feed.PROGRESS_SCHEMA) == [
        (0, 0, 1, 1, 1),
        (1, 1, 0, 2, 3),
        (2, 0, 0, 0, 3),
    ]
    assert collect_rows(
        spark.read.parquet(f"{output}/rejects"), "payload", "reject_reason"
    ) == [("<html>", "bad_json")]


def test_a_late_play_cancels_an_alert_and_raises_another(
    spark, stump_registry, tmp_path
):
    def alerts_after(*messages: dict) -> list[tuple]:
        source = land_records(spark, tmp_path / "topic", messages, MESSAGES_SCHEMA)
        alerts = topic.keep_swing_alerts(
            spark, source, stump_registry, str(tmp_path / "output"), pace=CATCH_UP
        )
        return collect_rows(alerts, "previous_play_id", "play_id")

    assert alerts_after(
        make_message(1, make_play(10)),
        make_message(3, make_play(30, total_home_score=0.0)),
    ) == [(10, 30)]
    assert alerts_after(make_message(2, make_play(20, total_home_score=0.0))) == [
        (10, 20)
    ]
    assert alerts_after(make_message(4, b"{")) == [(10, 20)]


def test_plays_count_towards_accuracy_once_their_game_has_a_result(
    spark, stump_registry, tmp_path
):
    def figures_with(result: int | None, *messages: dict) -> list[tuple]:
        games = land_records(
            spark,
            tmp_path / f"games-{result}",
            [make_game(make_play()["game_id"], "OWL", "ELK", result)],
            GAMES_SCHEMA,
        )
        source = land_records(spark, tmp_path / "topic", messages, MESSAGES_SCHEMA)
        weeks = accuracy.monitor_accuracy(
            spark, source, games, stump_registry, str(tmp_path / "out"), pace=CATCH_UP
        )
        return collect_rows(weeks, "row_count", "mse", "accuracy")

    assert figures_with(None, make_message(1, make_play(1))) == []
    assert figures_with(3, make_message(2, make_play(2, posteam="ELK"))) == [
        (2, 0.0625, 1)
    ]
    assert figures_with(0, make_message(3, b"{")) == [(2, 0.0625, 0.5)]


def test_catching_up_appends_once_and_leaves_the_stored_files_alone(
    spark, stump_registry, tmp_path
):
    logged = {
        "game_id": make_play()["game_id"],
        "play_id": 1,
        "run_id": "old",
        "win_prob": None,
        "predicted_at": KICKOFF,
    }
    store = land_records(spark, tmp_path / "log", [logged], PREDICTION_LOG_SCHEMA)
    stored_file = next((tmp_path / "log").iterdir())
    bodies = [
        make_play(1),
        make_play(1, game_id="other"),
        make_play(2, posteam="ELK"),
        make_play(2),
    ]
    source = land_records(
        spark,
        tmp_path / "topic",
        [make_message(number, body) for number, body in enumerate(bodies)],
        MESSAGES_SCHEMA,
    )
    for _ in range(2):
        log = catch_up_predictions(spark, source, stump_registry, store)
        assert collect_rows(log, "play_id", "win_prob", "is_new") == [
            (1, None, False),
            (1, 0.75, True),
            (2, 0.25, True),
        ]
    assert pq.read_table(stored_file).num_rows == 1


def test_the_feed_job_does_not_cache_the_plays_that_every_poll_repeats(
    spark, stump_registry, tmp_path
):
    payload = make_game_document(*map(feed_play, range(1, 41)))
    kept = []
    source = land_records(
        spark,
        tmp_path / "polls",
        [make_poll(number, payload) for number in range(50)],
        SNAPSHOTS_SCHEMA,
    )

    def weigh_and_cache(rows: DataFrame) -> AbstractContextManager[DataFrame]:
        kept.append(rows.toArrow().nbytes)
        return cached(rows)

    with patch("sideline.streaming.feed.cached", weigh_and_cache):
        assert (
            feed.score_feed(
                spark, source, stump_registry, str(tmp_path / "output"), pace=CATCH_UP
            ).count()
            == 40
        )
    assert 0 < sum(kept) < 3 * len(payload)
