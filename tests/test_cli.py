import pytest

from ratecast.cli import COMMANDS, main
from ratecast.sources.models import read_model_params
from ratecast.sources.outputs import Table


@pytest.mark.parametrize("command", [[], *[[name] for name in COMMANDS]], ids=str)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: ratecast" in capsys.readouterr().out


def test_options_are_passed_to_jobs(spark, awkward_dir, tmp_path, capsys):
    dir_args = ["--input-dir", awkward_dir, "--model-dir", f"{tmp_path}/model"]
    assert (
        main(["train", *dir_args, "--factors", "user", "movie", "--penalty", "2.5"])
        == 0
    )
    factors, penalty = read_model_params(Table(spark, f"{tmp_path}/model"))
    assert ([factor.name for factor in factors], penalty) == (["user", "movie"], 2.5)
    assert (
        main(
            [
                "stream-daily-rmse",
                *dir_args,
                "--output-dir",
                str(tmp_path),
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert "received_day" in capsys.readouterr().out


def test_query_writes_all_result_rows(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "--name",
                "rating_histogram",
                "--input-dir",
                awkward_dir,
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert Table(spark, f"{tmp_path}/rating_histogram").read().count() == 23


def test_handled_error_returns_nonzero_exit_code(spark, awkward_dir, tmp_path, caplog):
    dir_args = [
        "--model-dir",
        str(tmp_path),
        "--input-dir",
        awkward_dir,
        "--output-dir",
        str(tmp_path),
    ]
    assert main(["predict", *dir_args]) == 1
    assert "holds no finished table" in caplog.text
