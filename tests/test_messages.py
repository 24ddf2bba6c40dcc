"""Tests for message serialization and channels. The corrupt payloads and broker names are synthetic."""

import json
import math

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.operators.messages import (
    decode_messages,
    encode_messages,
    scoring_count_aggs,
)
from sideline.schemas import MESSAGES_SCHEMA, PLAY_INPUTS
from sideline.sources.channels import (
    KafkaTopic,
    MessageFolder,
    kafka_records_to_messages,
    resolve_channel,
)
from sideline.sources.tables import create_small_dataframe
from tests.builders import (
    make_message,
    make_play,
    make_plays_df,
    collect_rows,
    collect_values,
)
from tests.samples import fuzz_json

STRATEGIES_BY_TYPE = {
    "string": st.text(),
    "int": st.integers(-(2**31), 2**31 - 1),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "double": st.floats(allow_nan=False),
}
NUMERIC_INPUTS = [name for name, dtype in PLAY_INPUTS.items() if dtype != "string"]
PLAY_STRATEGY = st.fixed_dictionaries(
    {name: STRATEGIES_BY_TYPE[dtype] for name, dtype in PLAY_INPUTS.items()}
)


def decode_bodies(spark: SparkSession, *bodies: dict | bytes | None) -> DataFrame:
    return decode_messages(
        create_small_dataframe(
            spark,
            [make_message(message_id, body) for message_id, body in enumerate(bodies)],
            MESSAGES_SCHEMA,
        )
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(plays=st.lists(PLAY_STRATEGY, min_size=5, max_size=20))
@example(
    plays=[
        {
            name: make_play(ydstogo=math.inf, yardline_100=-math.inf, time="Infinity")[
                name
            ]
            for name in PLAY_INPUTS
        }
    ]
)
def test_complete_plays_round_trip_through_encode_and_decode(spark, plays):
    source_df = create_small_dataframe(spark, plays, PLAY_INPUTS)
    encoded_df = encode_messages(source_df).withColumns(
        {"message_id": F.lit(0), "timestamp": F.current_timestamp()}
    )
    assert collect_rows(decode_messages(encoded_df), *PLAY_INPUTS) == collect_rows(
        source_df, *PLAY_INPUTS
    )
    assert [json.loads(row.value) for row in encoded_df.collect()] == plays


def test_encode_drops_incomplete_plays_without_validating_clock(spark):
    encoded_df = encode_messages(
        make_plays_df(spark, make_play(1, time="--"), make_play(2, down=None))
    )
    assert collect_rows(encoded_df, "key", "play_id") == [(b"2020_01_ELK_OWL", 1)]


def test_body_other_than_single_utf8_json_object_is_corrupt_with_null_inputs(spark):
    bodies = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'[{"qtr": 1}]',
        b'{"qtr": 1',
        b'{"qtr": 1} x',
        b'{"qtr": 1}{"qtr": 2}',
    ]
    bodies += [
        b"{'qtr': 1}",
        b'{"qtr": 1,}',
        b'{"qtr": 1, "time": "\xff"}',
        b'{"down": "2", "qtr": 1, "time": ',
    ]
    bodies += [b'{"qtr": 1}],"closed":true}', b'{"qtr": 1}],"more":[2']
    rows = collect_rows(decode_bodies(spark, *bodies), "corrupt", *PLAY_INPUTS)
    assert rows == [(True, *[None] * len(PLAY_INPUTS))] * len(bodies)


def test_type_mismatch_nulls_field_and_preserves_other_fields(spark):
    downs = [
        b'"2"',
        b"1.5",
        b"2.0",
        b"2147483648",
        b"true",
        b"[2]",
        b'{"n": 2}',
        b"null",
        b'""',
    ]
    decoded_df = decode_bodies(
        spark,
        *[
            b'{"qtr": 1, "down": %s, "ydstogo": 10, "Time": "x"}' % down
            for down in downs
        ],
    )
    assert set(
        collect_rows(decoded_df, "corrupt", "qtr", "down", "ydstogo", "time")
    ) == {(False, 1, None, 10, None)}


def test_string_in_double_field_decodes_to_null(spark):
    decoded_df = decode_bodies(
        spark, *[b'{"ydstogo": "%s"}' % text for text in (b"10", b"NaN", b"Infinity")]
    )
    assert collect_rows(decoded_df, "corrupt", "ydstogo") == [(False, None)] * 3


def test_number_in_string_field_is_preserved_verbatim(spark):
    numbers = ["701772945", "1.50", "1e3", "-0.0", "123456789012345678901234567890"]
    decoded_df = decode_bodies(
        spark, *[b'{"game_id": %s}' % number.encode() for number in numbers]
    )
    assert collect_values(decoded_df, "game_id", by="message_id") == numbers


def reference_decode(body: bytes) -> tuple:
    """Decode a body with Python's JSON parser and return the corrupt flag and numeric inputs."""
    try:
        fields = json.loads(body.decode(), parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return (True, *[None] * len(NUMERIC_INPUTS))
    allowed_types = {"int": [int], "bigint": [int], "double": [int, float]}
    values = {name: fields.get(name) for name in NUMERIC_INPUTS}
    return (
        False,
        *[
            value if type(value) in allowed_types[PLAY_INPUTS[name]] else None
            for name, value in values.items()
        ],
    )


def test_decode_matches_python_parser_on_fuzzed_messages(spark):
    bodies = fuzz_json(make_message(0, make_play())["value"], 20_000)
    rows = collect_rows(
        decode_bodies(spark, *bodies), "message_id", "corrupt", *NUMERIC_INPUTS
    )
    assert [
        body
        for body, row in zip(bodies, rows, strict=True)
        if row[1:] != reference_decode(body)
    ] == []


def test_messages_are_counted_by_first_validation_failure(spark):
    decoded_df = decode_bodies(
        spark,
        b"{",
        b"{}",
        make_play(down=None, time="--"),
        make_play(time="--"),
        make_play(),
        make_play(),
    )
    assert decoded_df.agg(*scoring_count_aggs(decoded_df)).first().asDict() == {
        "message_count": 6,
        "corrupt_count": 1,
        "incomplete_count": 2,
        "bad_clock_count": 1,
        "scorable_count": 2,
    }


def test_address_resolves_to_kafka_topic_or_folder():
    assert resolve_channel("kafka://a:9092,b:9092/plays") == KafkaTopic(
        "a:9092,b:9092", "plays"
    )
    assert resolve_channel("hdfs://cluster/plays") == MessageFolder(
        "hdfs://cluster/plays"
    )
    with pytest.raises(ValueError, match="servers/topic"):
        resolve_channel("kafka://a:9092")


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss():
    options = KafkaTopic("a:9092", "plays").read_options()
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )


def test_kafka_message_ids_are_unique_and_increasing_within_partition(spark):
    records = [
        make_message(0, b"{}") | {"partition": partition, "offset": offset}
        for partition in (0, 1)
        for offset in (0, 2**40)
    ]
    schema = MESSAGES_SCHEMA | {"partition": "int", "offset": "bigint"}
    ids = [
        row.message_id
        for row in kafka_records_to_messages(
            create_small_dataframe(spark, records, schema).drop("message_id")
        ).collect()
    ]
    assert ids == sorted(set(ids))


def test_committed_batch_is_not_republished(spark, tmp_path):
    folder = MessageFolder(str(tmp_path))
    for batch_id, play_id in [(0, 1), (1, 2), (1, 3)]:
        folder.publish_batch(
            encode_messages(make_plays_df(spark, make_play(play_id))), batch_id
        )
    assert collect_rows(decode_messages(folder.read(spark)), "play_id") == [(1,), (2,)]
