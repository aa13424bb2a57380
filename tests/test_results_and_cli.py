from types import SimpleNamespace

import pytest

from fairfold import cli
from fairfold.errors import VerificationError
from fairfold.jobs import JOBS
from fairfold.sources.results import Run, get_latest_run, publish
from fairfold.sources.scratch import materialize, get_checkpoint_folder


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return cli.main


def test_interrupted_run_preserves_last_published_run(spark, tmp_path):
    with publish(spark, "job", str(tmp_path)) as run:
        run.write("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), publish(spark, "job", str(tmp_path)) as run:
        run.write("numbers", spark.range(1))
        raise KeyboardInterrupt
    assert get_latest_run(spark, str(tmp_path)).read("numbers").count() == 3


def test_file_edited_in_place_fails_verification(spark, tmp_path):
    run = Run(spark, str(tmp_path))
    run.write_json("note.json", [1])
    (tmp_path / "note.json").write_text("[2]")
    with pytest.raises(VerificationError):
        run.read_json("note.json")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises_error():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_cli_passes_options_to_job_and_publishes_result(
    spark, command, small_data_dir, tmp_path
):
    assert (
        command(
            [
                "budget_table",
                "--input",
                small_data_dir,
                "--output",
                str(tmp_path),
                "--shares",
                "0.5",
                "1",
            ]
        )
        == 0
    )
    assert {
        row.budget_share
        for row in get_latest_run(spark, str(tmp_path)).read("result").collect()
    } == {0.5, 1.0}


def test_failed_verification_returns_nonzero_exit_code(command, data_dir, capsys):
    assert command(["evidence_verify", "--input", data_dir, "--strict"]) == 1
    assert "does not match its manifest" in capsys.readouterr().err


def test_every_job_appears_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())
