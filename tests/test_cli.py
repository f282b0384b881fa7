import pytest

from tabmill import cli
from tests.support import write_files


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert "positional arguments" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["flights-extract", "in", "out", "--month", "7"]).month == 7
    assert parse(["sample-export", "in", "folder", "file", "--key", "a", "b"]).key == [
        "a",
        "b",
    ]
    assert parse(["passengers-load", "in", "out", "--as-text"]).as_text is True
    assert (
        parse(["wine-daily", "in", "out", "today", "--test-size", "0.3"]).test_size
        == 0.3
    )


def test_job_runs_from_command_line(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    input_dir = write_files(tmp_path / "texts", {"a.txt": "again and again"})
    cli.main(["word-count", input_dir, str(tmp_path / "counts"), "--min-count", "2"])
    assert "|again|" in capsys.readouterr().out
