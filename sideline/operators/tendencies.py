"""Rolling team and passer features. All values use only earlier rows, so there is no look-ahead leakage.

Plays can be heavily skewed towards one team, so all windows are computed through :class:`Ordering`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.missing import nan_to_null, empty_to_null
from sideline.operators.ordering import Ordering
from sideline.operators.repeats import merge_duplicate_plays
from sideline.schemas import PLAY_KEY
from sideline.sources.scratch import materialize

PLAY_MIX_WINDOW = 10
FORM_WINDOW_PLAYS = 50
FORM_WINDOW_PASSES = 10
FORM_WINDOW_TRIPS = 10
FORM_WINDOW_GAMES = 3
EXPLOSIVE_YARDS = 20
RED_ZONE_YARDS = 20


def is_scrimmage_play() -> Column:
    """Return a predicate that matches runs and passes with a known possession team."""
    return _is_run_or_pass() & (F.col("posteam") != "")


def _is_run_or_pass() -> Column:
    return F.col("play_type").isin("run", "pass")


def _is_pass() -> Column:
    return F.col("play_type") == "pass"


def _passer() -> Column:
    """Return the passer ID, or null for non-pass plays and unknown passers."""
    return F.when(_is_pass(), empty_to_null("passer_id"))


def _flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


class RollingForm:
    """Builds trailing-window features for the runs and passes in a play table.

    Start from :attr:`scrimmage` or :attr:`passes` and chain the required ``with_*`` methods. Each method computes group
    sizes from the raw table, which scans only a column or two and avoids a second deduplication.
    """

    def __init__(self, plays: DataFrame):
        self._plays = plays.filter(_is_run_or_pass())
        self.runs_and_passes = merge_duplicate_plays(plays).filter(_is_run_or_pass())

    @property
    def scrimmage(self) -> DataFrame:
        """Runs and passes with a known possession team, deduplicated by play key."""
        return self.runs_and_passes.filter(is_scrimmage_play())

    @property
    def passes(self) -> DataFrame:
        """Passes with a known passer, deduplicated by play key."""
        return self.runs_and_passes.filter(_passer().isNotNull())

    def with_play_mix(self, df: DataFrame) -> DataFrame:
        """Add ``run_rate``, ``pass_rate`` and the ``mix_plays`` count over the offense's recent plays in the game."""
        return self._ordering(["game_id", "posteam"], ["play_id"]).trailing(
            df,
            PLAY_MIX_WINDOW,
            mix_plays=F.count("*"),
            run_rate=F.avg(_flag(~_is_pass())),
            pass_rate=F.avg(_flag(_is_pass())),
        )

    def with_offense_epa(self, df: DataFrame) -> DataFrame:
        """Add ``offense_epa``: mean expected points added (EPA) over the offense's recent plays, across games."""
        ordering = self._ordering(["posteam"], PLAY_KEY)
        return ordering.trailing(
            ordering.cluster(df), FORM_WINDOW_PLAYS, offense_epa=F.avg("epa")
        )

    def with_defense_epa(self, df: DataFrame) -> DataFrame:
        """Add ``defense_epa_allowed``: the same for the plays that the defense last faced."""
        return self._trailing_by(
            empty_to_null("defteam"),
            df,
            FORM_WINDOW_PLAYS,
            defense_epa_allowed=F.avg("epa"),
        )

    def with_pressure_and_explosiveness(self, df: DataFrame) -> DataFrame:
        """Add the quarterback hit rate and explosive play rate over the offense's recent plays."""
        with_counts = self._ordering(["posteam"], PLAY_KEY).trailing_counts(
            df,
            FORM_WINDOW_PLAYS,
            form_plays=F.lit(True),
            form_passes=_is_pass(),
            hits=_is_pass() & (F.col("qb_hit") == 1),
            explosions=F.col("yards_gained") >= EXPLOSIVE_YARDS,
        )
        rates = {
            "pressure_rate": F.try_divide("hits", "form_passes"),
            "explosive_rate": F.try_divide("explosions", "form_plays"),
        }
        return with_counts.withColumns(rates).drop("hits", "explosions")

    def with_completion_rate(self, df: DataFrame) -> DataFrame:
        """Add the passer's ``completion_rate`` over the previous ``passer_passes`` passes; null for non-pass plays."""
        return self._trailing_by(
            _passer(),
            df,
            FORM_WINDOW_PASSES,
            passer_passes=F.count("*"),
            completion_rate=F.avg(_flag(F.col("complete_pass") == 1)),
        )

    def _ordering(self, partition_by: list[str], order_by: list[str]) -> Ordering:
        return Ordering.balanced_on(
            self._plays.filter(is_scrimmage_play()), partition_by, order_by
        )

    def _trailing_by(
        self,
        partition_key: Column,
        df: DataFrame,
        window_size: int,
        **aggregates: Column,
    ) -> DataFrame:
        """Add trailing aggregates across games by a computed partition key, which is null where it does not apply."""
        keyed_plays = self._plays.filter(partition_key.isNotNull()).withColumn(
            "owner", partition_key
        )
        ordering = Ordering.balanced_on(keyed_plays, ["owner"], PLAY_KEY)
        return ordering.trailing(
            df.withColumn("owner", partition_key), window_size, **aggregates
        ).drop("owner")


def compute_red_zone_efficiency(deduped_plays: DataFrame) -> DataFrame:
    """Return each drive that reached the red zone, with the team's touchdown rate over its previous red zone trips."""
    snaps = deduped_plays.filter(
        F.col("drive").isNotNull()
        & F.col("down").isNotNull()
        & (F.col("posteam") != "")
    )
    drives = snaps.groupBy("game_id", "posteam", "drive").agg(
        F.min(F.when(F.col("yardline_100") <= RED_ZONE_YARDS, F.col("play_id"))).alias(
            "entry_play_id"
        ),
        F.bool_or(F.col("touchdown").eqNullSafe(1)).alias("scored"),
    )
    trips = materialize(drives.filter(F.col("entry_play_id").isNotNull()), "trips")
    ordering = Ordering.balanced_on(trips, ["posteam"], ["game_id", "entry_play_id"])
    with_rates = ordering.trailing(
        trips,
        FORM_WINDOW_TRIPS,
        window_trips=F.count("*"),
        red_zone_rate=F.avg(_flag(F.col("scored"))),
    )
    return with_rates.withColumn("window_trips", F.col("window_trips").cast("int"))


def compute_team_form(deduped_plays: DataFrame) -> DataFrame:
    """Compute each team's pre-game offensive and defensive EPA and success rate over its recent games.

    Plays are pre-aggregated by team and game, so the window spans games while the means stay weighted by play count.
    """
    plays = deduped_plays.filter(
        is_scrimmage_play() & F.col("epa").isNotNull() & (F.col("defteam") != "")
    )
    matchups = plays.groupBy(
        "game_id", F.col("posteam").alias("offense"), F.col("defteam").alias("defense")
    ).agg(
        F.count("*").alias("plays"),
        F.sum("epa").alias("epa"),
        F.count_if(F.col("epa") > 0).alias("success"),
    )
    units = ["offense", "defense"]
    metrics = ["plays", "epa", "success"]
    unit_metrics = {
        f"{unit}_{metric}": F.when(F.col("unit") == unit, F.col(metric))
        for unit in units
        for metric in metrics
    }
    team_games = materialize(
        matchups.unpivot(["game_id", *metrics], units, "unit", "team")
        .groupBy("team", "game_id")
        .agg(*[F.sum(value).alias(name) for name, value in unit_metrics.items()]),
        "team-games",
    )
    rolling_totals = Ordering.balanced_on(team_games, ["team"], ["game_id"]).trailing(
        team_games,
        FORM_WINDOW_GAMES,
        window_games=F.count("*"),
        **{name: F.sum(name) for name in unit_metrics},
    )
    means = [
        (F.col(f"{unit}_{metric}") / F.col(f"{unit}_plays")).alias(f"{unit}_{metric}")
        for unit in units
        for metric in ("epa", "success")
    ]
    return rolling_totals.select(
        "team", "game_id", F.col("window_games").cast("int"), *means
    )


def select_tendency_inputs(plays: DataFrame) -> DataFrame:
    """Select the columns that :func:`compute_latest_tendencies` requires for each run or pass."""
    return plays.filter(is_scrimmage_play()).select(
        "posteam",
        *PLAY_KEY,
        (~_is_pass()).alias("is_run"),
        nan_to_null("epa").alias("epa"),
    )


def compute_latest_tendencies(plays: DataFrame) -> DataFrame:
    """Return each team's current tendencies and the ``recent`` plays used to compute them, newest first.

    A play evicted from ``recent`` can never re-enter it, so ``recent`` is the only state needed for incremental
    updates, even with late-arriving plays.
    """
    deduped_plays = plays.groupBy("posteam", *PLAY_KEY).agg(
        F.bool_or("is_run").alias("is_run"), F.max("epa").alias("epa")
    )
    # The row number limit is also applied before the shuffle, so no single task receives all of a team's plays.
    recency_rank = F.row_number().over(
        Window.partitionBy("posteam").orderBy(*map(F.desc, PLAY_KEY))
    )
    recent_plays = deduped_plays.withColumn("age", recency_rank).filter(
        F.col("age") <= FORM_WINDOW_PLAYS
    )
    in_mix_window = F.col("age") <= PLAY_MIX_WINDOW
    return recent_plays.groupBy("posteam").agg(
        *[F.min_by(name, "age").alias(name) for name in PLAY_KEY],
        F.avg(F.when(in_mix_window, _flag(F.col("is_run")))).alias("run_rate"),
        F.avg(F.when(in_mix_window, _flag(~F.col("is_run")))).alias("pass_rate"),
        F.avg("epa").alias("offense_epa"),
        F.sort_array(
            F.collect_list(F.struct(*PLAY_KEY, "is_run", "epa")), asc=False
        ).alias("recent"),
    )
