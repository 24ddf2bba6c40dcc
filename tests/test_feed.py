"""Tests for parsing game documents. The malformed payloads and unusual play descriptions are synthetic."""

import json
import random

import pytest
from pyspark.sql import DataFrame, SparkSession

from sideline.jobs.feed import preview_feed, store_feed_plays
from sideline.operators import polls
from sideline.operators.feed import (
    extract_feed_plays,
    flatten_plays,
    parse_polls,
    extract_poll_teams,
    filter_usable_polls,
)
from sideline.schemas import PLAY_INPUTS, SNAPSHOTS_SCHEMA
from sideline.sources.tables import create_small_dataframe
from tests.builders import (
    AWAY_ID,
    Record,
    make_competitor,
    make_game_document,
    feed_play,
    land_records,
    make_poll,
    collect_rows,
    collect_values,
)
from tests.samples import fuzz_json

TIMEOUT_COLUMNS = ["home_timeouts_remaining", "away_timeouts_remaining"]
REVISION_COLUMNS = [
    "poll_id",
    "previous_poll_id",
    "source_play_id",
    "change",
    "changed_columns",
]


def make_polls_df(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return create_small_dataframe(
        spark,
        [make_poll(poll_id, payload) for poll_id, payload in enumerate(payloads)],
        SNAPSHOTS_SCHEMA,
    )


def flat(spark: SparkSession, *plays: Record) -> DataFrame:
    return extract_feed_plays(make_polls_df(spark, make_game_document(*plays)))


def collect_revisions(spark: SparkSession, *poll_records: Record) -> list[tuple]:
    return collect_rows(
        polls.detect_revisions(
            extract_feed_plays(
                create_small_dataframe(spark, poll_records, SNAPSHOTS_SCHEMA)
            )
        ),
        *REVISION_COLUMNS,
    )


def make_timeout_play(
    play_id: int, period: int | None, team_code: str | None
) -> Record:
    return (
        feed_play(play_id, period, text=f"Timeout #1 by {team_code} at 02:00.")
        if team_code
        else feed_play(play_id, period)
    )


def test_latest_usable_poll_is_deduplicated(spark):
    polls_df = make_polls_df(
        spark,
        make_game_document(feed_play(1)),
        make_game_document(feed_play(1), feed_play(2)),
        "<html>",
    )
    latest_plays = flatten_plays(polls.get_latest_polls(polls_df.union(polls_df)))
    assert collect_rows(latest_plays, "poll_id", "play_id") == [(1, 1), (1, 2)]


def test_extracts_all_play_inputs_from_document(spark):
    plays = flat(
        spark,
        make_timeout_play(7001234567890, 2, "ELK"),
        feed_play(7001234567891, 2, team=AWAY_ID),
    ).select(*PLAY_INPUTS)
    assert plays.dtypes == list(PLAY_INPUTS.items())
    assert collect_rows(plays, *PLAY_INPUTS) == [
        ("77", 7001234567890, 2, "12:00", 7, 0, "OWL", "OWL", 1, 10, 75, 3, 3, "Home"),
        ("77", 7001234567891, 2, "12:00", 7, 0, "OWL", "ELK", 1, 10, 75, 2, 3, "Away"),
    ]


@pytest.mark.parametrize("outline", [False, True])
def test_unusable_payloads_get_first_matching_reject_reason(spark, outline):
    valid_payload = make_game_document(feed_play(1))
    cases = {
        valid_payload: None,
        f" {valid_payload}\n": None,
        make_game_document(feed_play(1, homeScore="seven", period=[])): None,
        None: "bad_json",
        "": "bad_json",
        "<html>Busy</html>": "bad_json",
        "null": "bad_json",
        f"[{valid_payload}]": "bad_json",
        valid_payload[:-1]: "bad_json",
        valid_payload + "}": "bad_json",
        f"{valid_payload},{valid_payload}": "bad_json",
        valid_payload.replace('"', "'"): "bad_json",
        valid_payload.replace("the middle", "the \\middle"): "bad_json",
        "{}": "no_teams",
        make_game_document(
            feed_play(1), competitors=[make_competitor("home", "1", "OWL")]
        ): "no_teams",
        make_game_document(
            competitors=[
                make_competitor("home", "1", "OWL"),
                make_competitor("away", None, "ELK"),
            ]
        ): "no_teams",
        make_game_document(
            competitors=[
                make_competitor("home", "1", "OWL"),
                make_competitor("Away", "2", "ELK"),
            ]
        ): "no_teams",
        make_game_document(
            drives={"all": None, "current": {"plays": [feed_play(1)]}}
        ): "no_drives",
        make_game_document(
            drives={"all": [], "previous": [{"plays": [feed_play(1)]}]}
        ): "no_plays",
        make_game_document(drives={"previous": [{}, {"plays": []}, None]}): "no_plays",
    }
    parsed_df = parse_polls(make_polls_df(spark, *cases), outline)
    assert collect_values(parsed_df, "reject_reason", by="poll_id") == list(
        cases.values()
    )


def is_json_object(payload: str) -> bool:
    try:
        return isinstance(json.loads(payload, parse_constant=int), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("outline", [False, True])
def test_bad_json_detection_matches_python_parser_on_fuzzed_payloads(spark, outline):
    valid_payload = make_game_document(feed_play(1), feed_play(2)).encode()
    payloads = [
        payload.decode(errors="replace") for payload in fuzz_json(valid_payload, 10_000)
    ]
    payloads += [
        make_game_document(drives={"all": drives})
        for drives in ([7], [{"plays": ["none", feed_play(1)]}], [[]], {})
    ]
    reasons = collect_values(
        parse_polls(make_polls_df(spark, *payloads), outline),
        "reject_reason",
        by="poll_id",
    )
    assert [
        payload
        for payload, reason in zip(payloads, reasons)
        if (reason == "bad_json") == is_json_object(payload)
    ] == []


def test_poll_with_http_error_is_rejected_regardless_of_payload(spark):
    poll_records = [
        make_poll(poll_id, make_game_document(feed_play(1)), http_status=status)
        for poll_id, status in enumerate([None, 400, 399])
    ]
    reasons = collect_values(
        parse_polls(create_small_dataframe(spark, poll_records, SNAPSHOTS_SCHEMA)),
        "reject_reason",
        by="poll_id",
    )
    assert reasons == ["http_error", "http_error", None]


def test_type_mismatch_nulls_field_without_affecting_other_plays(spark):
    plays = flat(
        spark,
        feed_play(1),
        feed_play(2, homeScore="seven", clock="12:00"),
        feed_play(3),
    )
    assert collect_rows(plays, "play_id", "total_home_score", "time", "down") == [
        (1, 7, "12:00", 1),
        (2, None, None, 1),
        (3, 7, "12:00", 1),
    ]


def test_team_lookup_handles_blank_and_duplicate_abbreviations(spark):
    headers = [
        [("home", "1", "owl"), ("away", "2", "")],
        [("home", "1", "OWL"), ("away", "2", "owl")],
        [
            ("home", "1", "A"),
            ("away", "2", "B"),
            ("guest", "1", "C"),
            ("guest", "1", "A"),
        ],
        [
            ("home", "1", "A"),
            ("away", "2", " B"),
            ("home", "3", None),
            ("home", None, "D"),
        ],
    ]
    documents = [
        make_game_document(
            feed_play(1), competitors=[make_competitor(*entry) for entry in header]
        )
        for header in headers
    ]
    teams = extract_poll_teams(
        filter_usable_polls(parse_polls(make_polls_df(spark, *documents)))
    )
    assert collect_rows(
        teams, "poll_id", "home_id", "home_team", "away_team", "lookup"
    ) == [
        (0, "1", "OWL", "", ["OWL=1"]),
        (1, "1", "", "OWL", ["OWL=2"]),
        (2, "1", "C", "B", ["A=1", "B=2", "C=1"]),
        (3, "3", "", " B", [" B=2", "A=1"]),
    ]


def test_plays_are_ordered_by_numeric_sequence_with_ties_in_document_order(spark):
    sequence_numbers = ["1000", "200", None, "soon", "200.5", "200", "-1", "NaN"]
    plays = flat(
        spark,
        *[
            feed_play(index, sequenceNumber=sequence_number)
            for index, sequence_number in enumerate(sequence_numbers)
        ],
    )
    assert collect_values(plays, "play_id", by="position") == [6, 2, 3, 7, 1, 5, 4, 0]


def test_play_id_accepts_only_strings_of_up_to_18_digits(spark):
    raw_ids = ["007", "9" * 18, "1" * 19, "tmp-7", " 7", "-7", "", None]
    plays = flat(
        spark, *[feed_play(index, id=raw_id) for index, raw_id in enumerate(raw_ids)]
    )
    assert collect_values(plays, "play_id", by="position") == [
        7,
        int("9" * 18),
        *[None] * 6,
    ]


def test_description_is_trimmed_after_field_fallback(spark):
    texts = [
        (" \tA\n", "B", "C"),
        ("", " B", "C"),
        (None, "", "C"),
        ("  ", "B", "C"),
        (None, None, None),
    ]
    plays = [
        feed_play(play_id, text=text, description=desc, shortDescription=short_desc)
        for play_id, (text, desc, short_desc) in enumerate(texts)
    ]
    assert collect_values(flat(spark, *plays), "description", by="position") == [
        "A",
        "B",
        "C",
        "",
        "",
    ]


def test_parses_timeout_team_and_charged_side_from_text(spark):
    cases = {
        "Timeout #1 by ELK at 14:00.": ("ELK", "away"),
        " timeout\t#12  BY owl": ("OWL", "home"),
        "Timeout #1 by ZZZ at 14:00.": ("ZZZ", "home"),
        "Timeout #1 by ELKHORN": (None, None),
        "Timeout #1 by ELK2": (None, None),
        "Timeout by ELK": (None, None),
        "Official Timeout at 06:36.": (None, None),
        "After Timeout #1 by ELK": (None, None),
    }
    plays = flat(
        spark, *[feed_play(play_id, text=text) for play_id, text in enumerate(cases)]
    )
    assert [
        row[1:]
        for row in collect_rows(plays, "position", "timeout_team", "charged_side")
    ] == list(cases.values())


def test_unknown_possession_team_is_not_charged_timeout_and_defaults_to_away(spark):
    plays = flat(
        spark,
        make_timeout_play(1, 1, "ELK"),
        feed_play(2, team="9", text="Timeout #1 by ZZZ"),
        feed_play(3, team=None),
    )
    columns = [
        "position",
        "posteam",
        "location",
        "posteam_timeouts_remaining",
        "defteam_timeouts_remaining",
    ]
    assert collect_rows(plays, *columns)[1:] == [
        (2, None, "Away", 2, 3),
        (3, None, "Away", 2, 3),
    ]


def test_tracks_remaining_timeouts_across_periods(spark):
    steps = [
        (1, "ELK", 3, 3),
        (None, "ELK", 3, 2),
        (2, "ELK", 3, 1),
        (2, "ELK", 3, 0),
        (2, "OWL", 3, 0),
        (2, None, 2, 0),
        (3, "OWL", 3, 3),
        (4, None, 2, 3),
        (5, None, 2, 3),
        (2, None, 2, 3),
        (3, None, 3, 3),
    ]
    plays = flat(
        spark,
        *[
            make_timeout_play(play_id, period, team_code)
            for play_id, (period, team_code, _, _) in enumerate(steps)
        ],
    )
    assert [row[1:] for row in collect_rows(plays, "position", *TIMEOUT_COLUMNS)] == [
        step[2:] for step in steps
    ]
    assert collect_rows(plays, "position", "qtr", "period")[1] == (2, None, 1)


@pytest.mark.parametrize("allowance", [1, 3])
def test_timeouts_match_reference_implementation_on_random_games(spark, allowance):
    rng = random.Random(allowance)
    games = [
        [
            (rng.choice([None, 1, 2, 3, 4, 5]), rng.choice([None, "OWL", "ELK"]))
            for _ in range(rng.randint(1, 25))
        ]
        for _ in range(300)
    ]
    expected = []
    for poll_id, steps in enumerate(games):
        periods = [
            next((period for period, _ in steps[index::-1] if period), 1)
            for index in range(len(steps))
        ]
        for index, period in enumerate(periods):
            reset_index = max(
                (i for i in range(1, index + 1) if periods[i - 1] < 3 <= periods[i]),
                default=0,
            )
            timeout_calls = [team_code for _, team_code in steps[reset_index:index]]
            remaining = [
                max(allowance - timeout_calls.count(team_code), 0)
                for team_code in ("OWL", "ELK")
            ]
            expected.append((poll_id, index + 1, period, *remaining))

    documents = [
        make_game_document(
            *[make_timeout_play(play_id, *step) for play_id, step in enumerate(steps)][
                ::-1
            ]
        )
        for steps in games
    ]
    plays = flatten_plays(
        filter_usable_polls(parse_polls(make_polls_df(spark, *documents))),
        timeouts_per_half=allowance,
    )
    assert (
        collect_rows(plays, "poll_id", "position", "period", *TIMEOUT_COLUMNS)
        == expected
    )


def test_revisions_skip_failed_polls_and_list_changed_columns(spark):
    first = make_game_document(
        feed_play(1), feed_play(2), feed_play(3), feed_play(9, id=None)
    )
    second = make_game_document(
        feed_play(1), feed_play(2, text="Reviewed.", homeScore=None), feed_play(4)
    )
    revisions = polls.detect_revisions(
        extract_feed_plays(make_polls_df(spark, first, "<html>", second))
    )
    assert collect_rows(
        revisions,
        "source_play_id",
        "poll_id",
        "previous_poll_id",
        "change",
        "changed_columns",
    ) == [
        ("2", 2, 0, "edited", ["description", "total_home_score"]),
        ("3", 2, 0, "withdrawn", []),
    ]


def test_revisions_deduplicate_by_lowest_position_and_treat_restored_plays_as_new(
    spark,
):
    first = make_game_document(
        feed_play(1), feed_play(2), feed_play(3, id="1", text="Listed again.")
    )
    second = make_game_document(feed_play(1), feed_play(3, id="1", homeScore=14))
    third = make_game_document(
        feed_play(1, homeScore=14), feed_play(2, text="Reviewed.")
    )
    assert collect_revisions(
        spark, make_poll(0, first), make_poll(1, second), make_poll(2, third)
    ) == [
        (1, 0, "2", "withdrawn", []),
        (2, 1, "1", "edited", ["total_home_score"]),
    ]


def test_revisions_handle_redelivered_polls(spark):
    first = make_game_document(feed_play(1))
    second = make_game_document(feed_play(1, text="Reviewed."), feed_play(2))
    poll_records = [
        make_poll(0, first),
        make_poll(1, second),
        make_poll(1, second),
        make_poll(2, first) | {"poll_id": 0},
        make_poll(3, first),
    ]
    assert collect_revisions(spark, *poll_records) == [
        (0, 1, "1", "edited", ["description"]),
        (0, 1, "2", "withdrawn", []),
        (1, 0, "1", "edited", ["description"]),
    ]


def test_revisions_handle_nulls_and_empty_input(spark):
    sparse_payload = make_game_document(feed_play(1, None, None, text=None))
    no_play_id_payload = make_game_document(feed_play(1, id=None))
    polls_without_game_id = [
        make_poll(4, sparse_payload, game_id=None),
        make_poll(5, no_play_id_payload, game_id=None),
    ]
    poll_records = [
        make_poll(0, sparse_payload),
        make_poll(1, no_play_id_payload),
        make_poll(2, sparse_payload, game_id="78"),
        *polls_without_game_id,
    ]
    assert collect_revisions(
        spark,
        *poll_records,
        make_poll(3, make_game_document(feed_play(1)), fetched_at=None),
    ) == [
        (0, 3, "1", "edited", ["description", "posteam", "qtr"]),
        (1, 0, "1", "withdrawn", []),
    ]
    assert collect_revisions(spark) == []


def test_empty_poll_ends_outage_and_trailing_outage_stays_open(spark):
    polls_df = make_polls_df(
        spark,
        "{}",
        "<html>",
        make_game_document(),
        make_game_document(feed_play(1)),
        "{",
    )
    outages = polls.detect_outages(parse_polls(polls_df), polls.poll_order(polls_df))
    assert collect_rows(outages, "first_poll_id", "failed_polls", "reasons") == [
        (0, 2, ["bad_json", "no_teams"]),
        (4, 1, ["bad_json"]),
    ]
    assert [
        recovered_at is None
        for recovered_at in collect_values(outages, "recovered_at", by="first_poll_id")
    ] == [False, True]


def test_scoring_delays_measure_time_until_play_has_all_inputs(spark):
    first = make_game_document(
        feed_play(1), feed_play(2, clock=None), feed_play(3, clock=None)
    )
    delays = polls.compute_scoring_delays(
        extract_feed_plays(
            make_polls_df(
                spark, first, first, make_game_document(feed_play(1), feed_play(2))
            )
        )
    )
    assert collect_rows(delays, *delays.columns) == [("77", 3, 1, 1, 60, 120)]


def test_feed_job_stores_plays_and_rejected_payloads(spark, tmp_path):
    polls_path = land_records(
        spark,
        tmp_path / "polls",
        [make_poll(1, make_game_document(feed_play(5))), make_poll(2, "<html>")],
        SNAPSHOTS_SCHEMA,
    )
    stored_df = store_feed_plays(
        spark, polls_path, str(tmp_path / "plays"), str(tmp_path / "rejects")
    )
    assert collect_rows(stored_df, "poll_id", "play_id") == [(1, 5)]
    rejected_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_rows(rejected_df, "poll_id", "payload", "reject_reason") == [
        (2, "<html>", "bad_json")
    ]


def test_preview_shows_latest_usable_poll_and_skips_unknown_columns(spark, tmp_path):
    poll_records = [
        make_poll(1, make_game_document(feed_play(9))),
        make_poll(2, make_game_document(*map(feed_play, range(5)))),
        make_poll(3, "<html>"),
    ]
    preview_df = preview_feed(
        spark,
        land_records(spark, tmp_path, poll_records, SNAPSHOTS_SCHEMA),
        ["clock", "play_id", "game_id"],
        plays=2,
    )
    assert preview_df.columns == ["game_id", "position", "play_id"]
    assert collect_rows(preview_df, "position", "play_id") == [(1, 0), (2, 1)]
