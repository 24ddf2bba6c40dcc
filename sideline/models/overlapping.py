"""Training of multiple forests on overlapping data, such as expanding season windows or nested feature sets.

Counting, sampling, shuffling and binning the rows costs as much as training a forest on them. These steps run once
for all forests, with bins fine enough for each. Every forest then selects its rows and inputs from the shared shards.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.models.binned import Bins, rows_in_bins, threshold_sample_fraction
from sideline.models.encoding import Encoding
from sideline.models.forest import Forest
from sideline.models.growing import (
    MIN_ROWS_PER_TASK,
    ForestSettings,
    check_forest_size,
    fit_random_forest,
)
from sideline.operators.training_set import COPIES_COLUMN
from sideline.session import map_concurrently


@dataclass(frozen=True, eq=False)
class FitSpec:
    """One forest's training data: ``chosen`` is the row filter and ``columns`` are the feature columns."""

    chosen: Column
    columns: Sequence[str]


@dataclass(frozen=True, eq=False)
class _PreparedFit:
    """A fit with its encoding and valid training row count. ``mark`` names the boolean column flagging those rows."""

    mark: str
    chosen: Column
    encoding: Encoding
    size: int

    def marked(self, condition: Column) -> Column:
        """Return the membership flag column, true where ``condition`` holds and the inputs are finite."""
        return (self.encoding.is_finite() & condition).alias(self.mark)


def fit_overlapping_forests(
    df: DataFrame, specs: Sequence[FitSpec], settings: ForestSettings = ForestSettings()
) -> list[Forest]:
    """Fit one forest per spec, learning its categories, thresholds and trees only from that spec's rows."""
    spark, df = df.sparkSession, df.filter(_any(spec.chosen for spec in specs))
    encodings = map_concurrently(
        spark, lambda spec: Encoding.learn(df.filter(spec.chosen), spec.columns), specs
    )
    count_exprs = [
        F.count(F.when(encoding.is_finite() & spec.chosen, 1))
        for spec, encoding in zip(specs, encodings)
    ]
    total_rows, *row_counts = df.agg(F.count("*"), *count_exprs).first()
    fits = [
        _PreparedFit(
            f"in_fit_{index}", spec.chosen, encodings[index], row_counts[index]
        )
        for index, spec in enumerate(specs)
    ]

    def fit_separately(fit: _PreparedFit) -> tuple[_PreparedFit, Forest]:
        return fit, fit_random_forest(df.filter(fit.chosen), fit.encoding, settings)

    forests = dict(
        map_concurrently(
            spark,
            fit_separately,
            [fit for fit in fits if fit.size <= MIN_ROWS_PER_TASK],
        )
    )
    if large_fits := [fit for fit in fits if fit not in forests]:
        forests |= _fit_prepared_forests(df, total_rows, large_fits, settings)
    return [forests[fit] for fit in fits]


def _any(conditions: Iterable[Column]) -> Column:
    return F.greatest(*conditions, F.lit(False))


def _fit_prepared_forests(
    df: DataFrame,
    total_rows: int,
    fits: Sequence[_PreparedFit],
    settings: ForestSettings,
) -> dict[_PreparedFit, Forest]:
    """Fit the forests on shared binned rows. Each row's membership flags are binned like any other indicator."""
    shared_encoding = Encoding.joint(fit.encoding for fit in fits)
    bins_by_fit = _learn_bins(df, fits, shared_encoding, settings)
    merged_thresholds = [
        np.unique(np.concatenate(thresholds))
        for thresholds in zip(*(bins.thresholds for bins in bins_by_fit.values()))
    ]
    indicators = {fit: f"{fit.mark}=true" for fit in fits}
    encoding_with_flags = Encoding([*shared_encoding.inputs, *indicators.values()])
    train = df.select(
        *shared_encoding.columns,
        *[fit.marked(fit.chosen) for fit in fits],
        "win",
        COPIES_COLUMN,
    )

    with rows_in_bins(
        train,
        total_rows,
        encoding_with_flags,
        Bins(merged_thresholds + [np.array([0.5])] * len(fits)),
    ) as binned:

        def fit_forest(fit: _PreparedFit) -> tuple[_PreparedFit, Forest]:
            subset_bins = Bins(
                [
                    bins_by_fit[fit].thresholds[index]
                    for index in fit.encoding.places_in(shared_encoding)
                ]
            )
            inputs_per_split = settings.inputs_per_split(len(fit.encoding.inputs))
            with binned.part(indicators[fit], fit.encoding, subset_bins) as subset:
                forest = subset.grow(
                    settings.trees, settings.max_depth, inputs_per_split, settings.seed
                )
            check_forest_size(len(forest.value), "the fitted model")
            return fit, forest

        # Materialise the cache before concurrent fits race to fill it, and start the most expensive fits first.
        binned.shards.count()
        fits_by_cost = sorted(
            fits, key=lambda fit: fit.size * len(fit.encoding.inputs), reverse=True
        )
        return dict(map_concurrently(df.sparkSession, fit_forest, fits_by_cost))


def _learn_bins(
    df: DataFrame,
    fits: Sequence[_PreparedFit],
    encoding: Encoding,
    settings: ForestSettings,
) -> dict[_PreparedFit, Bins]:
    """Compute each fit's bins from a sample of its own rows, drawing all samples in a single scan."""
    sample_filters = {
        fit: fit.chosen
        & (F.col("draw") < threshold_sample_fraction(fit.size, settings.max_bins))
        for fit in fits
    }
    samples = (
        df.withColumn("draw", F.rand(settings.seed))
        .filter(_any(sample_filters.values()))
        .select(
            *encoding.values(),
            COPIES_COLUMN,
            *[fit.marked(sample_filters[fit]) for fit in fits],
        )
        .toArrow()
    )
    values = samples.drop_columns([fit.mark for fit in fits])
    return {
        fit: Bins.from_sample(values.filter(samples[fit.mark]), settings.max_bins)
        for fit in fits
    }
