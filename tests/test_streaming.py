"""Tests that streaming results match batch results regardless of input order, batching, restarts or replays."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardlens.sources import tables
from cardlens.sources.stored import StoredTable
from cardlens.streaming import sql
from cardlens.streaming.fraud import stream_fraud_scoring
from cardlens.streaming.monitoring import stream_model_monitor
from cardlens.streaming.purchases import stream_daily_category_spend, stream_rfm_upsert
from tests import awkward
from tests.support import assert_same_rows, run_sql

STREAMS = {
    stream_fraud_scoring: (
        tables.AUTHORIZATIONS,
        awkward.authorizations,
        sql.STREAM_FRAUD_SCORING,
    ),
    stream_rfm_upsert: (
        tables.TRANSACTIONS,
        awkward.transactions,
        sql.STREAM_RFM_UPSERT,
    ),
    stream_daily_category_spend: (
        tables.TRANSACTIONS,
        awkward.transactions,
        sql.STREAM_DAILY_CATEGORY_SPEND,
    ),
    stream_model_monitor: (tables.SCORE_LOG, awkward.scores, sql.STREAM_MODEL_MONITOR),
}


def deliveries(stream, data_dir, parts=3):
    """Write one input file per iteration, shuffling rows to spread duplicates and late data across files."""
    table, generate_rows, _ = STREAMS[stream]
    rows = generate_rows(random.Random(11))
    random.Random(12).shuffle(rows)
    Path(table.path(data_dir)).mkdir()
    for part in range(parts):
        awkward.write_rows(
            table, f"{table.path(data_dir)}/{part}.parquet", rows[part::parts]
        )
        yield part


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_output_matches_batch_after_each_restart(
    spark, small_dir, tmp_path, stream
):
    shutil.copy(tables.SAVED_TREES.path(small_dir), tmp_path)
    for _ in deliveries(stream, tmp_path):
        result_df = stream(spark, str(tmp_path), str(tmp_path / "out"))
        assert_same_rows(result_df.toArrow(), run_sql(tmp_path, STREAMS[stream][2]))


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch
):
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, df, keys):
        original_upsert(table, df, keys)
        raise OSError("lost just after the write")

    for _ in deliveries(stream_rfm_upsert, tmp_path, parts=2):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "upsert", upsert_then_fail)
            stream_rfm_upsert(spark, str(tmp_path), str(tmp_path / "out"))
        result_df = stream_rfm_upsert(spark, str(tmp_path), str(tmp_path / "out"))
        assert_same_rows(result_df.toArrow(), run_sql(tmp_path, sql.STREAM_RFM_UPSERT))


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    stream_rfm_upsert(spark, awkward_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_model_monitor(spark, str(tmp_path / "nowhere"))


def test_unscorable_authorizations_are_quarantined(spark, awkward_dir, tmp_path):
    scored_df = stream_fraud_scoring(spark, awkward_dir, str(tmp_path))
    quarantined = (
        spark.read.parquet(str(tmp_path / "table"))
        .where("status = 'quarantined'")
        .collect()
    )
    assert (
        scored_df.count() + len(quarantined)
        == tables.AUTHORIZATIONS.read(spark, awkward_dir).count()
    )
    assert quarantined
    assert all(
        row.score is None and row.bad_columns and row.received.auth_id == row.auth_id
        for row in quarantined
    )
