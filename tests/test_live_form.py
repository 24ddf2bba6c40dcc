"""Tests for point-in-time team form on live plays. All teams, games and reports are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession

from sideline.operators import live_form
from sideline.operators.live_form import known_plays, with_point_in_time_form
from sideline.operators.ordering import Ordering
from sideline.schemas import PLAYS_SCHEMA
from sideline.sources.tables import create_small_dataframe
from tests.builders import KICKOFF, Record, make_play, make_plays_df, collect_rows

GAME_ID = "2024_01_ELK_OWL"
MEASURES = ["pass_rate", "offense_epa", "defense_epa_allowed"]
REPORTS_SCHEMA = PLAYS_SCHEMA | {"report_id": "bigint", "reported_at": "timestamp"}
LIVE_PLAYS_SCHEMA = {
    "source": "string",
    "source_id": "bigint",
    "game_id": "string",
    "play_id": "bigint",
    "seen_at": "timestamp",
    "schedule_id": "string",
}


def make_live_play(play_id: int, offset_seconds: int, **overrides: object) -> Record:
    """Build a live play record with OWL on offense against ELK."""
    ids = {
        "source": "messages",
        "source_id": play_id,
        "game_id": GAME_ID,
        "play_id": play_id,
        "schedule_id": GAME_ID,
    }
    return (
        ids
        | {
            "seen_at": KICKOFF + timedelta(seconds=offset_seconds),
            "offense": "OWL",
            "defense": "ELK",
        }
        | overrides
    )


def make_report(report_id: int, offset_seconds: int, **overrides: object) -> Record:
    """Build a report record for a run play by OWL against ELK."""
    return (
        make_play(
            report_id,
            game_id=GAME_ID,
            report_id=report_id,
            reported_at=KICKOFF + timedelta(seconds=offset_seconds),
        )
        | overrides
    )


def compute_form(
    spark: SparkSession,
    live_plays: list[Record],
    history: list[Record],
    reports: list[Record],
) -> DataFrame:
    known_plays_df = known_plays(
        make_plays_df(spark, *history),
        create_small_dataframe(spark, reports, REPORTS_SCHEMA),
    )
    return with_point_in_time_form(
        create_small_dataframe(
            spark,
            live_plays,
            LIVE_PLAYS_SCHEMA | {"offense": "string", "defense": "string"},
        ),
        known_plays_df,
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_preserves_duplicate_and_incomplete_live_plays(spark, request, sliced):
    if sliced:
        request.getfixturevalue("tiny_slices")
    history = [
        make_play(1, epa=1.0),
        make_play(1, epa=1.0),
        make_play(2, epa=3.0, defteam=None, game_id=None),
    ]
    reports = [
        make_report(1, 10, epa=5.0, play_type="pass"),
        make_report(2, 15, epa=90.0, play_id=1),
        make_report(3, 20, epa=float("nan")),
        make_report(4, 20, epa=90.0, reported_at=None),
        make_report(5, 20, epa=90.0, posteam=None),
    ]
    live_plays = [
        make_live_play(1, 10),
        *[make_live_play(2, 11)] * 4,
        make_live_play(3, 21, source_id=None),
        make_live_play(4, 21, schedule_id=None, offense=None, defense=None),
        make_live_play(5, 21, offense=None),
        make_live_play(6, 21, seen_at=None),
        make_live_play(7, 21, offense="ELK", defense="OWL"),
    ]
    form_df = compute_form(spark, live_plays, history, reports)
    assert form_df.dtypes == [
        *LIVE_PLAYS_SCHEMA.items(),
        *[(name, "double") for name in MEASURES],
    ]
    assert collect_rows(form_df, *LIVE_PLAYS_SCHEMA) == collect_rows(
        create_small_dataframe(spark, live_plays, LIVE_PLAYS_SCHEMA), *LIVE_PLAYS_SCHEMA
    )
    assert collect_rows(form_df, "play_id", *MEASURES) == [
        (1, None, 2.0, 1.0),
        *[(2, 1.0, 3.0, 3.0)] * 4,
        (3, 0.5, 3.0, 3.0),
        (4, None, None, None),
        (5, None, None, 3.0),
        (6, None, None, None),
        (7, None, None, None),
    ]


def test_null_form_is_not_forward_filled_from_earlier_values(spark):
    reports = [make_report(i, i) for i in range(1, 51)]
    form_df = compute_form(
        spark,
        [make_live_play(1, 50), make_live_play(2, 51)],
        [make_play(epa=1.0)],
        reports,
    )
    assert collect_rows(form_df, "play_id", *MEASURES) == [
        (1, 0.0, 1.0, 1.0),
        (2, 0.0, None, None),
    ]


def test_handles_empty_live_or_known_plays(spark):
    assert collect_rows(
        compute_form(spark, [make_live_play(1, 1)], [], []), "play_id", *MEASURES
    ) == [(1, None, None, None)]
    assert (
        compute_form(spark, [], [make_play(epa=1.0)], [make_report(1, 1)]).count() == 0
    )


def test_all_measures_share_two_materializations_and_two_orderings(spark, monkeypatch):
    calls = []

    def spy_on(target: object, name: str) -> None:
        original = getattr(target, name)

        def wrapper(*args: object) -> object:
            calls.append(name)
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)

    spy_on(live_form, "materialize")
    spy_on(Ordering, "balanced_on")
    compute_form(spark, [make_live_play(1, 2)], [make_play()], [make_report(1, 1)])
    assert (calls.count("materialize"), calls.count("balanced_on")) == (2, 2)
