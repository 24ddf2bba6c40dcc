"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source and converted to a sampling rate. Each document is emitted ``floor(rate)`` times, plus once
more with probability equal to the fractional part of the rate. The random draw is a hash of the document, so results
are deterministic across reruns and task retries. A null source is treated like any other source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.llm.joins import broadcast_if_small
from sideline.operators.ordering import Ordering
from sideline.sources.scratch import materialize


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``. Null sizes count as 0."""
    totals = docs.groupBy("source").agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
    )
    return materialize(totals, "source-sizes")


def with_cycled_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = sizes.withColumn("unnamed", F.col("source").isNull())
    ranked = Ordering.balanced_on(sources, [], ["unnamed", "source"]).row_number(
        sources, "place"
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("place") - 1) % len(weights)).cast("int"),
    )
    return ranked.select(*sizes.columns, weight.alias("weight"))


def compute_sampling_rates(
    weighted_sources: DataFrame, budget: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Compute each source's ``target`` size and sampling ``rate`` from ``source``, ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated by weight. Each target is capped at ``max_repeats`` times the source's
    size; the excess is redistributed by weight, and is left unallocated only if every source is capped. Sources with
    size 0 or without a positive weight get a target of 0.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    cap = F.when(weight > 0, size * float(max_repeats)).otherwise(0.0)
    sources = weighted_sources.select(
        "source", "source_size", F.greatest(weight, F.lit(0.0)).alias("weight")
    )
    sources = materialize(
        sources.withColumn("full_at", F.try_divide(cap, weight)), "weighted-sources"
    )
    total_size, total_cap = (
        value or 0 for value in sources.agg(F.sum(size), F.sum(cap)).first()
    )

    # Water-filling: sources reach their caps in ascending order of cap / weight. For each source, assume that it and
    # all sources with a higher ratio stay below their caps. The resulting size per unit weight is never an
    # overestimate and is exact at the true cutoff, so take the maximum.
    cumulative = sources.filter(weight > 0).withColumn("room", -F.col("full_at"))
    sum_exprs = {"roomier_weight": weight, "roomier_limit": cap}
    cumulative = Ordering.balanced_on(cumulative, [], ["room", "source"]).running(
        cumulative, totals=sum_exprs
    )
    remaining_budget = budget * total_size - (total_cap - F.col("roomier_limit") - cap)
    size_per_weight = (
        cumulative.agg(
            F.max(remaining_budget / (F.col("roomier_weight") + weight))
        ).first()[0]
        or 0.0
    )

    target = F.least(cap, weight * size_per_weight)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def sample_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """Return each row as a ``document`` struct, with its source's ``rates`` columns and a sampled ``copies`` count.

    Sources missing from ``rates`` get 0 copies. Rows with the same id and text get the same random draw.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2.0**53
    docs_with_draw = docs.select(F.struct("*").alias("document"), draw.alias("draw"))
    rates = broadcast_if_small(
        rates, 64 + F.coalesce(F.octet_length("source"), F.lit(0))
    )
    base_copies = F.floor("rate")
    copies = F.coalesce(
        base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("int"),
        F.lit(0),
    )
    joined = docs_with_draw.join(
        rates, F.col("document.source").eqNullSafe(F.col("source")), "left"
    )
    return joined.withColumn("copies", copies.cast("int")).drop("draw")


def mix(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """Build the mixed corpus by emitting each row, unchanged, once per sampled copy. Empty input gives empty output."""
    copy_counts = sample_copy_counts(docs, rates, seed)
    return copy_counts.select(
        "document", F.explode(F.array_repeat(F.lit(True), "copies"))
    ).select("document.*")
