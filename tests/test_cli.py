"""Tests for the command-line interface."""

from datetime import UTC
from pathlib import Path

import pytest

from feedlake.cli import main
from feedlake.config import Run
from feedlake.jobs import discover_jobs
from feedlake.schemas import POSTS
from tests.rows import at, make_post_page, response, table, values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("feedlake.cli.build_session", lambda: spark)


@pytest.fixture
def config(lake, tmp_path):
    path = tmp_path / "lake.toml"
    layers = [f'{layer} = "{folder}"' for layer, folder in vars(lake.layers).items()]
    path.write_text("\n".join(["[layers]", *layers]))
    return str(path)


def test_bronze_silver_and_gold_run_as_separate_commands(spark, lake, config, tmp_path):
    responses_path = str(tmp_path / "fetched")
    table(
        spark, "api_responses", [response(make_post_page(1, 2), run_id="r1")]
    ).write.parquet(responses_path)
    main(
        [
            "bronze",
            config,
            "posts",
            "hot",
            "--run-id",
            "r1",
            "--responses",
            responses_path,
        ]
    )
    main(
        [
            "silver",
            config,
            "posts",
            "hot",
            "--run-id",
            "r1",
            "--hour",
            "2026-01-12T02:00+02:00",
        ]
    )
    main(["gold", config, "posts", "--run-id", "g1", "--day", "2026-01-12"])
    assert values(lake.gold(POSTS).read(), "post_id", "run_id") == [
        (1, "g1"),
        (2, "g1"),
    ]
    with pytest.raises(SystemExit, match="run r2 got no page"):
        main(
            [
                "bronze",
                config,
                "posts",
                "hot",
                "--run-id",
                "r2",
                "--responses",
                responses_path,
            ]
        )


def test_polls_only_due_streams_and_compacts_closed_days(
    spark, config, monkeypatch, capsys
):
    request_counts = []

    def fake_fetch_pages(requests, run_id):
        request_counts.append(
            requests.where("source = 'posts' AND tag = 'hot'").count()
        )
        minutes = (poll_times[-1] - at()).total_seconds() / 60
        return table(
            spark,
            "api_responses",
            [response(make_post_page(len(request_counts)), minutes)]
            * request_counts[-1],
        )

    poll_times = []
    monkeypatch.setattr("feedlake.cli.fetch_pages", fake_fetch_pages)
    monkeypatch.setattr(
        "feedlake.cli.Run", lambda: Run(as_of=poll_times[-1].replace(tzinfo=UTC))
    )
    for hours in (1, 2, 3):
        poll_times.append(at(hours=hours))
        main(["poll", config])
    assert request_counts == [1, 0, 1]

    main(["compact", config])
    assert "posts: 0 days" in capsys.readouterr().out
    main(["compact", config, "--before", "2026-01-13"])
    assert "posts: 1 days" in capsys.readouterr().out


def test_invalid_commands_exit_with_error_message(config):
    with pytest.raises(SystemExit, match="posts/cold is not configured"):
        main(["silver", config, "posts", "cold"])
    with pytest.raises(SystemExit, match="no silver posts for 2026-01-12"):
        main(["gold", config, "posts", "--day", "2026-01-12"])
    with pytest.raises(SystemExit, match="there is no job"):
        main(["job", "read_table", "anywhere"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []


def test_jobs_can_be_listed_and_run(spark, tiny_tables, tmp_path, capsys):
    main(["jobs"])
    assert "request_plan " in capsys.readouterr().out
    main(["job", "request_plan", tiny_tables, "--out", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "results" / "request_plan")).count() == 16
