"""Tests that the CLI passes options to jobs and prints their results."""

import pytest

from sideline import cli
from sideline.models.registry import Registry
from sideline.plans.catalog import QUERIES
from sideline.sources.tables import table_path


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_end_to_end_from_plays_to_live_predictions(spark, small_data, tmp_path, capsys):
    plays_path = table_path(small_data, "plays")
    messages_path = table_path(small_data, "play_messages")
    commands = [
        f"store-features --plays {plays_path} --output {tmp_path}/features",
        f"store-labels --plays {plays_path} --output {tmp_path}/labels",
        f"train-forest --features {tmp_path}/features --labels {tmp_path}/labels --registry {tmp_path}/runs"
        " --trees 3 --max-depth 2 --test-share 0.5 --hold-out-games",
        f"score-messages --source {messages_path} --registry {tmp_path}/runs --output {tmp_path}/live"
        " --metric mse --no-higher-is-better --max-cycles 1",
    ]
    for command in commands:
        cli.main(command.split())
    params = Registry(spark, f"{tmp_path}/runs").runs().first().params
    assert (
        params.items()
        >= {
            "n_estimators": "3",
            "max_depth": "2",
            "test_size": "0.5",
            "split_by": "game",
        }.items()
    )
    assert "win_prob|" in capsys.readouterr().out
    assert not spark.read.parquet(f"{tmp_path}/live").isEmpty()


def test_run_query_writes_output_and_rejects_unknown_name(spark, small_data, tmp_path):
    cli.main(
        [
            "run-query",
            "--name",
            "season_counts",
            "--data-dir",
            small_data,
            "--output",
            str(tmp_path),
        ]
    )
    assert "game_count" in spark.read.parquet(str(tmp_path)).columns
    with pytest.raises(ValueError, match="there is no query 'standings'"):
        cli.main(["run-query", "--name", "standings", "--data-dir", small_data])


def test_list_queries_prints_every_query_with_description(capsys):
    cli.main(["list-queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    assert all(text.endswith(".") for text in descriptions.values())


def test_missing_path_option_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["store-features", "--plays", "somewhere"])
    assert "required: --output" in capsys.readouterr().err


def test_unknown_experiment_exits_with_one_line_error(small_data):
    with pytest.raises(SystemExit, match="sideline: there is no experiment 'other'"):
        cli.main(
            ["evaluate-best-run", "--registry", small_data, "--experiment", "other"]
        )
