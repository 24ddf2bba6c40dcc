"""Strict parsing of JSON objects from untrusted text. Malformed input never fails the job."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def parse_json_columns(
    text: Column, fields: str, extract_columns: Callable[[Column], Mapping[str, Column]]
) -> Column:
    """Parse JSON text and return a ``select`` expression that expands to the columns from ``extract_columns``.

    ``extract_columns`` receives a struct with the declared ``fields``, which is null unless the text is exactly one
    complete JSON object. A field with a type mismatch becomes null without affecting the other fields.
    """

    def build_output_struct(parsed: Column) -> Column:
        return F.struct(
            *[value.alias(name) for name, value in extract_columns(parsed).items()]
        )

    # from_json ignores content after the first value. Wrap the text in an array ending in a sentinel to detect it.
    wrapped_json = F.concat(F.lit('{"_items":['), text, F.lit(',{"_end":true}]}'))
    envelope = F.from_json(
        wrapped_json,
        f"_items array<struct<{fields}, _end boolean>>, flawed string",
        PARSER_OPTIONS,
    )
    # Use a generator to block predicate pushdown: a filter pushed through a projection would parse the JSON again.
    return F.inline(
        F.transform(
            F.transform(F.array(envelope), _parse_single_object), build_output_struct
        )
    )


def _parse_single_object(envelope: Column) -> Column:
    """Extract the payload from the envelope, or return null unless it is a single well-formed object.

    Type mismatches and syntax errors are both flagged as corrupt, so those few records are reparsed to tell them apart.
    """
    items = envelope["_items"]
    corrupt_record = envelope["flawed"]
    is_single_object = (F.size(items) == 2) & F.get(items, 1)["_end"]
    is_well_formed = (
        corrupt_record.isNull() | F.try_parse_json(corrupt_record).isNotNull()
    )
    return F.when(is_single_object & is_well_formed, F.get(items, 0))
