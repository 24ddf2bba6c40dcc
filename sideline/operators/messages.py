"""Encode and decode live topic messages: one UTF-8 JSON object per play, containing the 14 play inputs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.strict_json import parse_json_columns
from sideline.operators.features import build_features, has_game_clock, has_inputs
from sideline.schemas import PLAY_INPUTS, to_ddl


def encode_messages(plays: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Serialize each play with complete inputs to ``key``, ``value`` and ``play_id``. The clock is not validated.

    Messages are keyed by game id so that the topic preserves their order within each game.
    """
    return plays.filter(has_inputs(plays)).select(
        F.col("game_id").cast("binary").alias("key"),
        _message_json().cast("binary").alias("value"),
        "play_id",
        *keep,
    )


def _message_json() -> Column:
    """Serialize the play inputs to JSON.

    JSON has no infinity and Spark would write it as a string, so it is encoded as a number that overflows a double.
    """
    payload = F.to_json(
        F.struct(
            *[
                F.col(name).cast(dtype).alias(name)
                for name, dtype in PLAY_INPUTS.items()
            ]
        )
    )
    double_cols = [name for name, dtype in PLAY_INPUTS.items() if dtype == "double"]
    normalized_payload = F.regexp_replace(
        payload,
        f'"({"|".join(double_cols)})":"(?<sign>-?)Infinity"',
        '"$1":${sign}1e999',
    )
    return F.when(
        F.greatest(*map(F.abs, double_cols)) == math.inf, normalized_payload
    ).otherwise(payload)


def decode_messages(
    messages: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse each message into a typed row.

    A value that is not a UTF-8 JSON object is flagged as ``corrupt`` and has null inputs.
    """
    payload = F.col("value").cast("string")

    def extract_inputs(play: Column) -> dict[str, Column]:
        string_fields = {
            name: _raw_text_field(play[name], name, payload)
            for name, dtype in PLAY_INPUTS.items()
            if dtype == "string"
        }
        return (
            {"corrupt": play.isNull()}
            | {name: play[name] for name in PLAY_INPUTS}
            | string_fields
        )

    return messages.select(
        "message_id",
        F.make_valid_utf8(F.col("key").cast("string")).alias("message_key"),
        F.col("timestamp").alias("sent_at"),
        parse_json_columns(
            F.try_validate_utf8(payload), to_ddl(PLAY_INPUTS), extract_inputs
        ),
        *keep,
    )


def _raw_text_field(parsed: Column, name: str, payload: Column) -> Column:
    """Return a string field, restoring its raw digits if it was sent as a number, as parsing may turn 1.50 into 1.5."""
    raw_number = F.regexp_extract(payload, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    was_number = parsed.contains(".") & (
        raw_number.try_cast("double") == parsed.try_cast("double")
    )
    return F.when(was_number, raw_number).otherwise(parsed)


def build_message_features(decoded_df: DataFrame) -> DataFrame:
    """Build features for each scorable decoded message, keeping ``message_id`` and ``sent_at``."""
    return build_features(decoded_df, keep=["message_id", "sent_at"])


def scoring_count_aggs(decoded_df: DataFrame) -> list[Column]:
    """Return aggregates that count total, scorable and skipped messages, the latter by their first skip reason."""
    is_corrupt = F.col("corrupt")
    is_complete = has_inputs(decoded_df)
    has_clock = has_game_clock()
    return [
        F.count("*").alias("message_count"),
        F.count(F.when(is_corrupt, 1)).alias("corrupt_count"),
        F.count(F.when(~is_corrupt & ~is_complete, 1)).alias("incomplete_count"),
        F.count(F.when(is_complete & ~has_clock, 1)).alias("bad_clock_count"),
        F.count(F.when(is_complete & has_clock, 1)).alias("scorable_count"),
    ]
