"""Tests for filtering training rows to those with finite inputs, using synthetic data."""

import math

from sideline.models.encoding import Encoding
from sideline.sources.scratch import materialize
from sideline.sources.tables import create_small_dataframe


def test_finite_input_filter_scans_only_non_imputed_columns(spark, capsys):
    values = [-1.7e308, -0.0, 1.7e308, math.inf, -math.inf, math.nan, None]
    records = [{"plain": plain, "wind": wind} for plain in values for wind in values]
    input_df = materialize(
        create_small_dataframe(spark, records, {"plain": "double", "wind": "double"}),
        "inputs",
    )
    valid_df = (
        Encoding(["plain", "wind"], {"wind": 7.0}).learnable(input_df).select("plain")
    )
    valid_df.explain("formatted")
    assert "wind" not in capsys.readouterr().out
    assert sorted(row.plain for row in valid_df.collect()) == sorted(
        values[:3] * len(values)
    )
