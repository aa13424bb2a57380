"""Test that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fairfold.plans import portable
from fairfold.sources import filesystem
from fairfold.sources.scratch import get_scratch_folder
from fairfold.streaming import jobs, sinks, tables
from tests.support import assert_same_rows

N_PARTS = 3
STREAMS = [
    (jobs.stream_file_ingest, ["source_files"]),
    (jobs.stream_score_upsert, ["score_requests"]),
    (jobs.stream_input_monitor, ["score_requests"]),
    (jobs.stream_threshold_metrics, ["contact_scores", "campaign_contacts"]),
]


def write_input_part(data_dir, folder, table_names, part_no):
    """Write one of several random, overlapping parts of each table, with an mtime a month before the previous part's."""
    for name in table_names:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        path = folder / f"{name}.parquet" / f"{part_no}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[part_no::N_PARTS] + shuffled_indices[:5]), path
        )
        os.utime(path, (0, path.stat().st_mtime - part_no * 30 * 86400))


@pytest.mark.parametrize("job, inputs", STREAMS)
def test_stream_resumes_after_a_crash(
    spark, small_data_dir, tmp_path, monkeypatch, job, inputs
):
    os.symlink(
        f"{small_data_dir}/model_artifacts.parquet",
        tmp_path / "model_artifacts.parquet",
    )
    monkeypatch.setattr(sinks, "MAX_PARTS", 2)
    original_add = sinks.IncrementalTable.add

    def add_and_crash(table, df, batch):
        original_add(table, df, batch)
        if batch.number == 1:
            raise OSError("stopped after writing, before the checkpoint")

    def run_stream():
        return job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)

    write_input_part(small_data_dir, tmp_path, inputs, 0)
    write_input_part(small_data_dir, tmp_path, inputs, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after writing"
    ):
        patch.setattr(sinks.IncrementalTable, "add", add_and_crash)
        run_stream()
    write_input_part(small_data_dir, tmp_path, inputs, 2)
    resumed_df = run_stream()
    assert_same_rows(resumed_df, job(spark, small_data_dir))

    if job is jobs.stream_file_ingest:
        for kind, n_records in (
            resumed_df.groupBy("file_kind").sum("good_records").collect()
        ):
            assert (
                tables.RECORD_TABLES[kind].read(spark, f"{tmp_path}/out").count()
                == n_records
            )
    if job is jobs.stream_score_upsert:
        rejected_df = portable.batch_score(spark, small_data_dir).filter(
            "status != 'ok'"
        )
        quarantine_df = tables.REJECTED_REQUESTS.read(spark, f"{tmp_path}/out")
        assert_same_rows(quarantine_df, rejected_df.select(quarantine_df.columns))


def test_uncommitted_batch_is_ignored_and_retry_is_idempotent(spark, tmp_path):
    table = sinks.IncrementalTable("numbers", "id bigint")
    batch = sinks.MicroBatch(str(tmp_path), 0)
    spark.range(9).write.parquet(
        f"{tmp_path}/numbers/batch-000000000000-crashed/part=0-changes"
    )
    assert table.read(spark, batch.folder).count() == 0
    table.add(spark.range(2), batch)
    table.add(spark.range(2), batch)
    assert table.read(spark, batch.folder).count() == 2


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_PARTS", 1)
    table = sinks.IncrementalTable(
        "numbers", "id bigint", ("id",), lambda df, key: df.distinct(), n_buckets=8
    )
    table.add(spark.range(800), sinks.MicroBatch(str(tmp_path), 0))
    table.add(spark.range(800, 801), sinks.MicroBatch(str(tmp_path), 1))
    (rewritten_path,) = tmp_path.glob("numbers/batch-*1-*/part=*")
    assert 50 < spark.read.parquet(str(rewritten_path)).count() < 150
    assert_same_rows(table.read(spark, str(tmp_path)), spark.range(801))


def test_micro_batches_clean_up_scratch_tables(spark, small_data_dir):
    paths_before = filesystem.glob(spark, f"{get_scratch_folder(spark)}/*")
    jobs.stream_file_ingest(spark, small_data_dir)
    assert filesystem.glob(spark, f"{get_scratch_folder(spark)}/*") == paths_before
