"""Data quality reports for training and inference data. Each report scans its input once."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.game_state import is_valid_clock
from sideline.functions.missing import all_present
from sideline.functions.timeouts import TIMEOUTS_PER_HALF
from sideline.operators.labels import build_labels
from sideline.schemas import LABEL_INPUTS, NUMERIC_FEATURES, PLAY_INPUTS

VALID_LOCATIONS = ["Home", "Neutral"]
PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_ACCURACY = 2_000


def season_counts(plays: DataFrame) -> DataFrame:
    """Count each season's rows, games, populated columns, and rows with complete feature or label inputs."""
    game_counts = plays.groupBy("season", "game_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(all_present(plays, PLAY_INPUTS)).alias("feature_input_rows"),
        F.count_if(all_present(plays, LABEL_INPUTS)).alias("label_input_rows"),
        *[
            F.bool_or(F.col(name).isNotNull()).alias(f"has_{name}")
            for name in plays.columns
        ],
    )
    return game_counts.groupBy("season").agg(
        F.sum("row_count").alias("row_count"),
        F.count("game_id").alias("game_count"),
        sum(F.bool_or(f"has_{name}").cast("int") for name in plays.columns).alias(
            "filled_columns"
        ),
        F.sum("feature_input_rows").alias("feature_input_rows"),
        F.sum("label_input_rows").alias("label_input_rows"),
    )


def _validity_rules() -> dict[str, Column]:
    """Return the validation predicate for each feature and label input. Rules apply only to non-missing values."""
    return {
        "game_id": F.col("game_id") != "",
        "play_id": F.lit(True),
        "qtr": F.col("qtr") >= 1,
        "time": is_valid_clock(F.col("time")),
        "total_home_score": F.col("total_home_score") >= 0,
        "total_away_score": F.col("total_away_score") >= 0,
        "home_team": F.col("home_team") != "",
        "posteam": F.col("posteam") != "",
        "down": F.col("down").between(1, 4),
        "ydstogo": F.col("ydstogo") >= 0,
        "yardline_100": F.col("yardline_100").between(1, 99),
        "posteam_timeouts_remaining": F.col("posteam_timeouts_remaining").between(
            0, TIMEOUTS_PER_HALF
        ),
        "defteam_timeouts_remaining": F.col("defteam_timeouts_remaining").between(
            0, TIMEOUTS_PER_HALF
        ),
        "location": F.col("location").isin(VALID_LOCATIONS),
        "result": F.lit(True),
    }


def audit_input_quality(plays: DataFrame) -> DataFrame:
    """Count missing and invalid values for each season and required input column."""
    column_stats = []
    for name, is_valid in _validity_rules().items():
        is_present = all_present(plays, [name])
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(~is_present).alias("missing_rows"),
                F.count_if(is_present & ~is_valid).alias("invalid_rows"),
            )
        )
    return (
        plays.groupBy("season")
        .agg(F.array(*column_stats).alias("findings"))
        .select("season", F.inline("findings"))
    )


def audit_label_rules(plays: DataFrame) -> DataFrame:
    """Compare the original label rule with the actual outcomes, by season and home or away possession."""
    labels = build_labels(plays, keep=["season", "posteam_is_home"])
    is_mismatch = F.col("win") != F.col("win_as_written")
    return labels.groupBy("season", "posteam_is_home").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_mismatch).alias("differing_rows"),
        F.count_distinct(F.when(is_mismatch, F.col("game_id"))).alias(
            "differing_games"
        ),
        F.avg("win").alias("mean_win"),
        F.avg("win_as_written").alias("mean_win_as_written"),
    )


def compute_feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of each numeric feature, per ``season`` and overall, using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantile_aggs = [
        F.percentile_approx(
            F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias(name)
        for name in NUMERIC_FEATURES
    ]
    scope = F.when(F.grouping("season") == 1, "all").otherwise(
        F.col("season").cast("string")
    )
    return (
        features.rollup("season")
        .agg(scope.alias("scope"), F.count("*").alias("row_count"), *quantile_aggs)
        .unpivot(["scope", "row_count"], list(NUMERIC_FEATURES), "feature", "quantiles")
        .select("*", F.posexplode("quantiles").alias("index", "quantile_value"))
        .withColumn("percentile", F.lit(list(percentiles))[F.col("index")])
        .select("scope", "feature", "percentile", "row_count", "quantile_value")
    )


def compute_feature_drift(sources: Mapping[str, DataFrame], baseline: str) -> DataFrame:
    """Compute each feature's summary statistics per source and its standardized mean shift from ``baseline``.

    ``unseen_location`` is the fraction of rows whose location never occurs in the baseline. Moments are computed per
    location and then pooled, which avoids a second pass over the baseline.
    """
    combined_df = reduce(
        DataFrame.unionByName,
        [
            features.select(
                F.lit(name).alias("source"),
                "location",
                "posteam_is_home",
                *NUMERIC_FEATURES,
            )
            for name, features in sources.items()
        ],
    )
    pooled_stats = _pool_moments(_moments_by_location(combined_df, baseline))

    def get_baseline_value(value: Column) -> Column:
        return F.max(F.when(F.col("source") == baseline, value)).over(
            Window.partitionBy("feature")
        )

    baseline_std_dev = get_baseline_value(
        F.when(F.col("min_value") < F.col("max_value"), F.col("std_dev"))
    )
    return pooled_stats.withColumn(
        "mean_shift",
        F.try_divide(
            F.col("mean_value") - get_baseline_value(F.col("mean_value")),
            baseline_std_dev,
        ),
    )


def _moments_by_location(df: DataFrame, baseline: str) -> DataFrame:
    def build_moments(
        mean: Column, variance: Column, min_value: Column, max_value: Column
    ) -> Column:
        return F.struct(
            mean.alias("mean"),
            variance.alias("variance"),
            min_value.alias("low"),
            max_value.alias("high"),
        )

    feature_cols = {
        name: F.col(name).cast("double")
        for name in [*NUMERIC_FEATURES, "posteam_is_home"]
    }
    location_stats = df.groupBy("source", "location").agg(
        F.count("*").alias("rows"),
        *[
            build_moments(F.avg(x), F.var_pop(x), F.min(x), F.max(x)).alias(name)
            for name, x in feature_cols.items()
        ],
    )
    unseen_flag = (
        ~F.bool_or(F.col("source") == baseline).over(Window.partitionBy("location"))
    ).cast("double")
    return (
        location_stats.withColumn(
            "unseen_location",
            build_moments(unseen_flag, F.lit(0.0), unseen_flag, unseen_flag),
        )
        .unpivot(
            ["source", "rows"], [*feature_cols, "unseen_location"], "feature", "moments"
        )
        .select("source", "feature", "rows", "moments.*")
    )


def _pool_moments(location_stats: DataFrame) -> DataFrame:
    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("rows")) / F.sum("rows")

    mean = F.col("mean")
    between_group_variance = F.greatest(
        weighted_mean(mean * mean) - weighted_mean(mean) ** 2, F.lit(0.0)
    )
    variance = weighted_mean(F.col("variance")) + F.when(
        F.min(mean) < F.max(mean), between_group_variance
    ).otherwise(0.0)
    return location_stats.groupBy("source", "feature").agg(
        F.sum("rows").alias("row_count"),
        weighted_mean(mean).alias("mean_value"),
        F.sqrt(variance).alias("std_dev"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
