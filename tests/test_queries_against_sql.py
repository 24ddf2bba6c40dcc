"""Tests that every query expressible in SQL returns the same result as its reference SQL in DuckDB."""

import pytest

from sideline.plans import (
    enrichment,
    enrichment_sql,
    evaluation,
    evaluation_sql,
    feed,
    feed_sql,
    history,
    history_sql,
    inputs,
    inputs_sql,
    live,
    live_sql,
    serving,
    serving_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    history.load_seasons: history_sql.ALL_SEASON_PLAYS,
    history.season_counts: history_sql.SEASON_COUNTS,
    history.build_features: history_sql.FEATURE_ROWS,
    history.build_labels: history_sql.LABEL_ROWS,
    history.training_set: history_sql.TRAINING_SET,
    history.win_rate_by_situation: history_sql.WIN_RATE_BY_SITUATION,
    history.merge_repeated_plays: history_sql.MERGED_PLAYS,
    history.play_key_audit: history_sql.PLAY_KEY_AUDIT,
    history.input_quality_report: history_sql.INPUT_QUALITY,
    history.label_rule_audit: history_sql.LABEL_RULE_AUDIT,
    history.publish_plays: history_sql.PUBLISHED_PLAYS,
    inputs.feature_drift: inputs_sql.FEATURE_DRIFT,
    inputs.design_matrix: inputs_sql.DESIGN_MATRIX,
    feed.snapshot_rejects: feed_sql.REJECTED_POLLS,
    feed.feed_teams: feed_sql.POLL_TEAMS,
    feed.feed_play_list: feed_sql.PLAY_LIST,
    feed.feed_timeouts: feed_sql.TIMEOUTS,
    feed.feed_to_plays: feed_sql.FLAT_PLAYS,
    feed.feed_preview: feed_sql.PREVIEW,
    feed.feed_training_rows: feed_sql.TRAINING_ROWS,
    feed.poll_progress: feed_sql.POLL_PROGRESS,
    feed.feed_scoring_delays: feed_sql.SCORING_DELAYS,
    feed.feed_revisions: feed_sql.REVISIONS,
    feed.feed_outages: feed_sql.OUTAGES,
    feed.timeout_rule_backtest: feed_sql.TIMEOUT_BACKTEST,
    live.decode_messages: live_sql.DECODED_MESSAGES,
    live.live_from_messages: live_sql.MESSAGE_PREDICTIONS,
    live.stream_play_upserts: live_sql.UPSERTED_PLAYS,
    live.stream_game_board: live_sql.GAME_BOARD,
    live.stream_swing_alerts: live_sql.SWING_ALERTS,
    live.message_scoring_counts: live_sql.HOURLY_COUNTS,
    live.stream_accuracy_monitor: live_sql.WEEKLY_ACCURACY,
    live.stream_team_tendencies: live_sql.TEAM_TENDENCIES,
    live.live_from_feed: live_sql.FEED_PREDICTIONS,
    live.live_feed_status: live_sql.FEED_STATUS,
    live.feed_current_plays: feed_sql.CURRENT_PLAYS,
    live.feed_to_messages: live_sql.BRIDGED_MESSAGES,
    live.accumulate_predictions: live_sql.BACKFILLED_PREDICTIONS,
    serving.best_run: serving_sql.TOP_RUNS,
    serving.evaluate_best_run: serving_sql.BEST_RUN_EVALUATION,
    serving.serving_accuracy_by_time: serving_sql.SERVING_ACCURACY_BY_TIME,
    serving.stored_model_leaderboard: serving_sql.LEADERBOARD,
    serving.promote_model: serving_sql.PROMOTION,
    serving.score_history: serving_sql.SCORED_HISTORY,
    serving.blended_probability: serving_sql.BLENDED_PROBABILITIES,
    evaluation.predictions_with_truth: evaluation_sql.PREDICTIONS_WITH_TRUTH,
    evaluation.prediction_metrics: evaluation_sql.RUN_METRICS,
    evaluation.prediction_auc: evaluation_sql.RUN_AUC,
    evaluation.accuracy_by_time: evaluation_sql.ACCURACY_BY_TIME,
    evaluation.calibration_by_quarter: evaluation_sql.CALIBRATION_BY_QUARTER,
    evaluation.error_by_segment: evaluation_sql.ERROR_BY_SEGMENT,
    evaluation.compare_logged_runs: evaluation_sql.RUN_PAIRS,
    evaluation.team_games: evaluation_sql.TEAM_GAMES,
    evaluation.game_trajectory: evaluation_sql.TRAJECTORIES,
    evaluation.top_swings: evaluation_sql.TOP_SWINGS,
    evaluation.game_summaries: evaluation_sql.GAME_SUMMARIES,
    enrichment.rolling_play_mix: enrichment_sql.PLAY_MIX,
    enrichment.passer_completion_form: enrichment_sql.COMPLETION_FORM,
    enrichment.rolling_pressure_and_explosiveness: enrichment_sql.PRESSURE_AND_EXPLOSIVENESS,
    enrichment.rolling_epa: enrichment_sql.ROLLING_EPA,
    enrichment.red_zone_efficiency: enrichment_sql.RED_ZONE_TRIPS,
    enrichment.team_form: enrichment_sql.TEAM_FORM,
    enrichment.possession_time: enrichment_sql.POSSESSION_TIME,
    enrichment.game_context_features: enrichment_sql.GAME_CONTEXT,
    enrichment.enriched_features: enrichment_sql.ENRICHED_FEATURES,
    enrichment.point_in_time_form: enrichment_sql.POINT_IN_TIME_FORM,
    enrichment.elo_ratings: enrichment_sql.ELO_RATINGS,
}

ORDERED_GROUP_QUERIES = [
    history.publish_plays,
    feed.feed_revisions,
    feed.feed_outages,
    feed.timeout_rule_backtest,
    evaluation.prediction_auc,
    evaluation.team_games,
    evaluation.game_trajectory,
    evaluation.top_swings,
    enrichment.rolling_play_mix,
    enrichment.passer_completion_form,
    enrichment.rolling_pressure_and_explosiveness,
    enrichment.rolling_epa,
    enrichment.red_zone_efficiency,
    enrichment.possession_time,
    enrichment.point_in_time_form,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, dirty_data, query):
    assert_matches_sql(query(spark, dirty_data), SQL_BY_QUERY[query], dirty_data)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "query", ORDERED_GROUP_QUERIES, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql_when_large_groups_are_sliced(
    spark, dirty_data, query
):
    assert_matches_sql(query(spark, dirty_data), SQL_BY_QUERY[query], dirty_data)
