"""Feature enrichment queries: rolling form, time of possession, game conditions and team strength."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.jobs.history import store_enriched_features
from sideline.operators import context, game_flow, tendencies
from sideline.operators.features import build_features
from sideline.operators.live_form import (
    known_plays,
    live_plays,
    with_point_in_time_form,
)
from sideline.operators.ordering import play_order
from sideline.operators.repeats import merge_duplicate_plays
from sideline.operators.tendencies import RollingForm
from sideline.ratings import elo, glicko, strength
from sideline.schemas import FEATURES, PLAY_KEY
from sideline.sources.scratch import new_scratch_path
from sideline.sources.tables import read_table, repartition_small_scan, table_path


def rolling_play_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run or pass, return the offense's run and pass rates over its previous ten plays in the game."""
    form = RollingForm(read_table(spark, data_dir, "plays"))
    df = form.with_play_mix(form.scrimmage.select(*PLAY_KEY, "posteam", "play_type"))
    return df.select(
        *PLAY_KEY,
        "posteam",
        _window_size("mix_plays", "window_plays"),
        "run_rate",
        "pass_rate"
    )


def passer_completion_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pass, return the passer's completion rate over the previous ten passes."""
    form = RollingForm(read_table(spark, data_dir, "plays"))
    df = form.with_completion_rate(
        form.passes.select(*PLAY_KEY, "passer_id", "play_type", "complete_pass")
    )
    return df.select(
        *PLAY_KEY,
        "passer_id",
        _window_size("passer_passes", "window_passes"),
        "completion_rate"
    )


def rolling_pressure_and_explosiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run or pass, return the offense's pressure and explosive play rates over its previous 50 plays."""
    form = RollingForm(read_table(spark, data_dir, "plays"))
    plays = form.scrimmage.select(
        *PLAY_KEY, "posteam", "play_type", "qb_hit", "yards_gained"
    )
    window_sizes = [
        _window_size("form_plays", "window_plays"),
        _window_size("form_passes", "window_passes"),
    ]
    df = form.with_pressure_and_explosiveness(plays)
    return df.select(
        *PLAY_KEY, "posteam", *window_sizes, "pressure_rate", "explosive_rate"
    )


def rolling_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run or pass, return mean offensive EPA and defensive EPA allowed over each unit's previous 50 plays."""
    form = RollingForm(read_table(spark, data_dir, "plays"))
    plays = form.scrimmage.select(*PLAY_KEY, "posteam", "defteam", "epa")
    return form.with_defense_epa(form.with_offense_epa(plays)).drop("epa")


def red_zone_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return red zone drives with the team's touchdown rate over its previous ten red zone trips."""
    return tendencies.compute_red_zone_efficiency(
        merge_duplicate_plays(read_table(spark, data_dir, "plays"))
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pre-game offensive and defensive form over its previous three games."""
    return tendencies.compute_team_form(
        merge_duplicate_plays(read_table(spark, data_dir, "plays"))
    )


def possession_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' cumulative time of possession before each play."""
    plays = read_table(spark, data_dir, "plays")
    ordering = play_order(plays)
    return game_flow.compute_possession_time(
        merge_duplicate_plays(ordering.cluster(plays)), ordering
    )


def game_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return betting lines, venue and weather for each play, from the possession team's perspective."""
    features = build_features(read_table(spark, data_dir, "plays"))
    return context.with_context(features, read_table(spark, data_dir, "games")).drop(
        *FEATURES
    )


def enriched_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide feature table, which has no look-ahead leakage."""
    plays_path = table_path(data_dir, "plays")
    games_path = table_path(data_dir, "games")
    return store_enriched_features(
        spark, plays_path, games_path, new_scratch_path(spark, "enriched")
    )


def point_in_time_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team form as of the time each live play was observed, for both the message and feed sources."""
    plays, games, reports = (
        read_table(spark, data_dir, name) for name in ("plays", "games", "play_reports")
    )
    messages, snapshots = (
        repartition_small_scan(read_table(spark, data_dir, name))
        for name in ("play_messages", "feed_snapshots")
    )
    return with_point_in_time_form(
        live_plays(messages, snapshots, games), known_plays(plays, reports)
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' pre-game Elo ratings and the home team's expected outcome."""
    return elo.compute_elo_ratings(read_table(spark, data_dir, "games"))


def glicko_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Glicko rating and rating deviation after each season."""
    return glicko.compute_glicko_ratings(read_table(spark, data_dir, "games"))


def adjusted_team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's opponent-adjusted strength per season, in points."""
    return strength.compute_adjusted_strength(read_table(spark, data_dir, "games"))


def _window_size(count: str, name: str) -> Column:
    return F.col(count).cast("int").alias(name)
