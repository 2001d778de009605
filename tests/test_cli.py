"""Tests for the command-line interface."""

import pytest

from tallyray.cli import main
from tallyray.sources.outputs import OutputFolder


def test_lists_and_describes_jobs(capsys):
    main([])
    assert "clean_posts" in capsys.readouterr().out
    main(["rebalance_classes"])
    assert "targets={1: 3500, 2: 3500}" in capsys.readouterr().out


def test_applies_settings_and_writes_output(spark, data, tmp_path):
    main(
        [
            "split_posts",
            data("sf0.001"),
            "--output",
            str(tmp_path),
            "--set",
            "seeds=[7]",
        ]
    )
    assert {
        row.seed
        for row in OutputFolder(spark, str(tmp_path)).read("split_posts").collect()
    } == {7}


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing"],
        ["split_posts", "in", "--set", "colour=red"],
        ["split_posts", "--set", "x"],
    ],
)
def test_invalid_arguments_exit_with_error(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "error:" in capsys.readouterr().err
