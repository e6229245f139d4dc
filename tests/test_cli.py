"""Tests for the CLI, run in the test Spark session."""

import pytest

from cardlens.cli import main


@pytest.mark.parametrize("command", ["ingest-csv", "watch-csv"])
def test_csv_commands_print_line_counts(spark, tmp_path, capsys, command):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "short.csv").write_text("1,2,3")
    main(
        [command, "--inbox", str(tmp_path / "inbox"), "--output", str(tmp_path / "out")]
    )
    assert "short.csv|field_count|1" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nothing"], "no query"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", *arguments, "--data", "anywhere"])
