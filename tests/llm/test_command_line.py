import runpy
import sys

import pytest

from fairfold import cli
from fairfold.llm.jobs import JOBS
from fairfold.llm.training_shards import TrainingShards
from fairfold.sources.results import get_latest_run
from tests.support import write_test_table

TEXTS = {1: "one two three four", 2: "zero one two three"}


@pytest.fixture
def command(spark, small_data_dir, tmp_path, monkeypatch):
    """Runs a job on two short documents, and returns its output folder."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    docs = ({"doc_id": doc_id, "text": text} for doc_id, text in TEXTS.items())
    input_dir = write_test_table(small_data_dir, "documents", docs, tmp_path)
    output_dir = str(tmp_path / "out")

    def run_job(*args: str) -> str:
        assert (
            cli.main([*args, "--input", input_dir, "--output", output_dir], JOBS) == 0
        )
        return output_dir

    return run_job


def test_help_lists_all_jobs(monkeypatch, capsys):
    monkeypatch.setattr(sys, "argv", ["fairfold.llm", "--help"])
    with pytest.raises(SystemExit):
        runpy.run_module("fairfold.llm")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_options_are_passed_to_operator(spark, command):
    result_df = get_latest_run(spark, command("repeated_words", "--k", "3")).read(
        "result"
    )
    assert dict(result_df.select("doc_id", "n_removed").collect()) == {1: 0, 2: 3}


def test_training_shards_are_readable_from_output_dir(
    spark, command, library_tokenizer
):
    shards = TrainingShards.latest(
        spark, command("training_shards", "--sequence-length", "16")
    )
    ((token_ids,),) = shards.read()
    decoded = library_tokenizer.decode(token_ids.tolist(), skip_special_tokens=False)
    assert len(token_ids) == 16 and set(decoded.split("<|endoftext|>")) == {
        *TEXTS.values(),
        "",
    }
