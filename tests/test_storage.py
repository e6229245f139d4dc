"""Tests for input validation, JSON documents, stored tables and the incremental RFM table."""

import json
import math
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cardlens.operators.incremental import merge_new_batches
from cardlens.plans.fraud.profile import fraud_validation_counts
from cardlens.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
    get_checkpoint_dir,
)
from cardlens.sources.documents import read_json, write_json
from cardlens.sources.stored import StoredTable
from cardlens.sources.tables import (
    AUTHORIZATIONS,
    COMPONENT_COLUMNS,
    MEMBERS,
    TRANSACTIONS,
    SchemaError,
)
from tests.awkward import write_rows
from tests.support import assert_same_rows


def test_schema_check_reports_all_mismatches(spark, small_dir):
    members_df = MEMBERS.read(spark, small_dir)
    with pytest.raises(
        SchemaError, match="age is missing; tenure is string, expected int"
    ):
        MEMBERS.check(
            members_df.drop("age").withColumn(
                "tenure", members_df["tenure"].cast("string")
            )
        )


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rows", 3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), "rows", 3)


def test_run_concurrently_returns_results_by_name_and_propagates_errors(spark):
    assert run_concurrently(
        spark, {"two": spark.range(2).count, "five": spark.range(5).count}
    ) == {"two": 2, "five": 5}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})


def test_documents_are_strict_json_with_unescaped_unicode(spark, tmp_path):
    path = tmp_path / "new folder" / "report.json"
    write_json(spark, str(path), {"old": True})
    write_json(
        spark,
        str(path),
        {"name": "활성 고객", "woe": [-math.inf, 1.5], "day": date(2025, 1, 1)},
    )
    text = path.read_text(encoding="utf-8")
    assert "활성 고객" in text
    assert json.loads(text) == {
        "name": "활성 고객",
        "woe": ["-Infinity", 1.5],
        "day": "2025-01-01",
    }
    with pytest.raises(Py4JJavaError):
        write_json(spark, str(path), {}, replace=False)
    assert read_json(spark, str(path)) == json.loads(text)
    assert not list(path.parent.glob("*draft*"))


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3), {"run": 1})
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id"),
            {"run": 2},
        )
    assert (table.read().count(), table.notes()) == (3, {"run": 1})


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    expected = {}
    for version in range(7):
        changes = {
            None: version,
            f"key{version % 3}": version,
            f"new{version}": version,
        }
        expected |= changes
        stored_df = table.upsert(
            create_local_dataframe(spark, changes.items(), "key string, version int"),
            ["key"],
            max_parts=3,
        )
        assert sorted(stored_df.collect(), key=repr) == sorted(
            table.read().collect(), key=repr
        )
        assert (stored_df.count(), dict(stored_df.collect())) == (
            len(expected),
            expected,
        )
        assert len({path.rsplit("/", 1)[0] for path in stored_df.inputFiles()}) <= 3


def test_invalid_rows_are_quarantined_once_with_bad_columns(spark, tmp_path):
    valid_row = {
        **dict.fromkeys(COMPONENT_COLUMNS, 0.0),
        "amount": 0.0,
        "time_s": 0.0,
        "is_fraud": 1,
    }
    rows = [
        {**valid_row, "auth_id": 1},
        {**valid_row, "auth_id": 2, "v3": None, "amount": -math.inf, "is_fraud": 2},
    ]
    write_rows(AUTHORIZATIONS, AUTHORIZATIONS.path(tmp_path), rows)
    fraud_validation_counts(spark, str(tmp_path), str(tmp_path / "quarantine"))
    quarantined = (
        StoredTable(spark, str(tmp_path / "quarantine"))
        .read()
        .select("auth_id", "bad_columns")
        .collect()
    )
    assert quarantined == [
        (2, {"v3": "null", "amount": "not_finite", "is_fraud": "out_of_range"})
    ]


def test_merge_ignores_duplicates_but_rejects_new_purchases_in_merged_month(
    spark, small_dir, tmp_path
):
    transactions_df = TRANSACTIONS.read(spark, small_dir)
    table = StoredTable(spark, str(tmp_path))
    initial_df = transactions_df.where("posted_at < '2024-02-15'")
    merged = merge_new_batches(initial_df, table).toArrow()
    assert_same_rows(
        merge_new_batches(initial_df.union(initial_df), table).toArrow(), merged
    )
    with pytest.raises(ValueError, match="2024-02-01 have gained purchases"):
        merge_new_batches(transactions_df, table)
