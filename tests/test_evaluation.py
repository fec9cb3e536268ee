"""Tests for validating and evaluating individual CSV files through the library and the CLI."""

import json

import pytest

from ratingloom import cli

HEADER = "user_id,book_id,rating_predict"
VALID_LINES = ["1,1,10", "1,2,0", "2,1,8"]


@pytest.fixture
def write(tmp_path):
    def write_lines(name: str, *lines: str) -> str:
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    return write_lines


@pytest.fixture
def solution(write):
    return write(
        "truth.csv",
        "stage,user_id,book_id,rating",
        "public,1,1,10",
        "public,1,2,0",
        "private,2,1,5",
    )


@pytest.fixture
def pairs(write):
    return write("test.csv", "user_id,book_id", "1,1", "1,2", "2,1")


def failed_rules(report) -> dict[str, int]:
    return dict(report.filter("NOT passed").select("rule", "violations").collect())


def test_cli_scores_valid_submission_and_reports_missing_pair(
    spark, write, solution, pairs, capsys
):
    valid_path = write("sound.csv", HEADER, *VALID_LINES)
    incomplete_path = write("short.csv", HEADER, *VALID_LINES[:2])
    assert (
        cli.main(["evaluate", "--submission", valid_path, "--solution", solution]) == 0
    )
    scores = json.loads(capsys.readouterr().out)
    assert (scores["public_score"], scores["private_score"]) == (1, pytest.approx(0.7))
    assert (
        cli.main(["evaluate", "--submission", incomplete_path, "--solution", solution])
        == 1
    )
    assert "missing pair: (2, 1)" in capsys.readouterr().err
    assert [
        cli.main(["validate", "--submission", path, "--test", pairs])
        for path in (valid_path, incomplete_path)
    ] == [0, 1]


def test_cli_lists_and_runs_named_queries(spark, tiny_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0 and "prediction_summary: " in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "prediction_summary",
                "--data",
                tiny_dir,
                "--output",
                str(tmp_path / "summary"),
            ]
        )
        == 0
    )
    assert "mean_prediction" in spark.read.parquet(str(tmp_path / "summary")).columns
