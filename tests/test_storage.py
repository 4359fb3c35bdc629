"""Tests for tables, scratch storage, connectors and shared Spark session utilities."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from fareline.frames import literal_frame
from fareline.session import default_settings, run_concurrently
from fareline.sources.scratch import materialize, create_scratch_folder, workspace
from fareline.sources.tables import MissingTableError, Table, PartialWriteError
from fareline.sources.topics import FolderTopic, KafkaTopic
from fareline.sources.versions import RETAINED_VERSIONS, KeyedTable, VersionedTable
from fareline.sources.warehouses import JdbcWarehouse
from tests.builders import (
    data_files,
    make_df,
    make_message,
    make_messages_df,
    write_parquet,
)
from tests.compare import assert_same_rows, collect_tuples

SCHEMA = {"day": "date", "value": "bigint"}
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def make_sample_df(*rows):
    return make_df(rows, SCHEMA)


def make_failing_df(*rows):
    """Return a DataFrame that triggers a task failure when written."""
    return (
        make_sample_df(*rows)
        .repartition(2)
        .filter("assert_true(rand() > value, 'disk full') IS NULL")
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, partition_by=("day",))


def test_read_raises_for_partially_written_table(table):
    write_parquet(
        f"{table.path}/day={MONDAY}/part-0.parquet", [(1,)], {"value": "bigint"}
    )
    with pytest.raises(MissingTableError):
        table.read()


@pytest.mark.parametrize("partition_by", [("day",), ()])
def test_failed_overwrite_preserves_existing_data(table, partition_by):
    table = replace(table, partition_by=partition_by)
    table.overwrite(make_sample_df((MONDAY, 1), (TUESDAY, 2)))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(make_failing_df((MONDAY, 9)))
    table.append(make_sample_df((WEDNESDAY, 3)))
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)])


def test_failed_partition_replacement_blocks_table_access_until_retried(
    table, monkeypatch
):
    table.overwrite(make_sample_df((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    partitions = [f"day={MONDAY}", f"day={TUESDAY}"]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_empty_partition", Mock(side_effect=OSError))
        table.replace_partitions(partitions, make_sample_df((MONDAY, 10)))

    assert not table.exists()
    for operation in (
        table.read_or_empty,
        lambda: table.append(make_sample_df((MONDAY, 5))),
        lambda: table.append_missing(make_sample_df((MONDAY, 5))),
        lambda: table.replace_partitions([f"day={WEDNESDAY}"], make_sample_df()),
    ):
        with pytest.raises(PartialWriteError):
            operation()
    table.replace_partitions(partitions, make_sample_df((MONDAY, 10)))
    assert_same_rows(table.read(), [(MONDAY, 10), (WEDNESDAY, 3)])


@pytest.mark.parametrize("broadcast_rows", [0, 1, 9])
def test_missing_rows_is_independent_of_broadcast_threshold(
    table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("fareline.sources.tables.MAX_BROADCAST_ROWS", broadcast_rows)
    table.overwrite(make_sample_df((MONDAY, 1), (MONDAY, 2), (TUESDAY, None)))
    missing_df = table.missing_rows(
        make_sample_df((MONDAY, 2), (TUESDAY, None), (TUESDAY, 1))
    )
    assert collect_tuples(missing_df) == [(TUESDAY, 1)]


def test_versioned_table_stays_readable_during_concurrent_and_failed_writes(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.overwrite(make_sample_df((MONDAY, 0)))
    values = range(1, RETAINED_VERSIONS + 4)
    observed = []
    with ThreadPoolExecutor(1) as pool:
        futures = [
            pool.submit(table.overwrite, make_sample_df((MONDAY, value)))
            for value in values
        ]
        while not futures[-1].done():
            (row,) = table.read().collect()
            observed.append(row.value)
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(make_failing_df((MONDAY, 99)))
    assert observed == sorted(observed) and collect_tuples(table.read()) == [
        (MONDAY, values[-1])
    ]


def test_keyed_table_writes_only_deltas_until_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=("day",), compact_after=1)
    table.upsert(make_sample_df((MONDAY, 1), (TUESDAY, 2)), 0)
    initial_files = data_files(tmp_path)
    table.upsert(make_sample_df((MONDAY, None)), 1)
    assert initial_files.items() < data_files(tmp_path).items()
    for _ in range(2):
        table.upsert(make_sample_df((WEDNESDAY, 3)), 2)
    assert_same_rows(table.read(), [(MONDAY, None), (TUESDAY, 2), (WEDNESDAY, 3)])
    assert len(table.read().inputFiles()) == 2


def test_workspace_is_deleted_on_context_exit(spark):
    with workspace(spark) as store:
        file, *_ = store(make_sample_df((MONDAY, 1))).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).exists()


def test_overwrite_removes_stale_partitions_in_dynamic_overwrite_mode(spark, table):
    with default_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.overwrite(make_sample_df((MONDAY, 1)))
        table.overwrite(make_sample_df((TUESDAY, 2)))
    assert collect_tuples(table.read()) == [(TUESDAY, 2)]


def test_replace_partitions_drops_empty_partitions_and_preserves_unlisted_ones(table):
    table.overwrite(make_sample_df((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    files_before = data_files(f"{table.path}/day={WEDNESDAY}")

    table.replace_partitions(
        [f"day={MONDAY}", f"day={TUESDAY}"], make_sample_df((MONDAY, 10))
    )

    assert_same_rows(table.read(), [(MONDAY, 10), (WEDNESDAY, 3)])
    assert not Path(f"{table.path}/day={TUESDAY}").exists()
    assert data_files(f"{table.path}/day={WEDNESDAY}") == files_before


def test_append_missing_completes_partially_committed_append(table):
    with pytest.raises(Exception, match="disk full"):
        table.append(make_failing_df((MONDAY, 1)))
    write_parquet(
        f"{table.path}/day={MONDAY}/part-0.parquet", [(None,)], {"value": "bigint"}
    )
    expected_rows = [(MONDAY, None), (MONDAY, 1), (TUESDAY, None)]
    for _ in range(2):
        table.append_missing(make_sample_df(*expected_rows))
        assert_same_rows(table.read(), expected_rows)


def test_append_does_not_commit_task_output_from_crashed_append(table):
    table.overwrite(make_sample_df())
    orphan_path = (
        f"{table.path}/_temporary/0/task_1_0001_m_000000/day={MONDAY}/part-0.parquet"
    )
    write_parquet(orphan_path, [(1,)], {"value": "bigint"})
    table.append(make_sample_df((MONDAY, 1)))
    assert collect_tuples(table.read()) == [(MONDAY, 1)]


def test_overwrite_splits_only_skewed_partitions_across_tasks(spark, table):
    day_expr = f"if(id % 5000 = 0, DATE '{TUESDAY}', DATE '{MONDAY}') AS day"
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        day_expr, "xxhash64(id) AS value"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        table.overwrite(skewed_df)
    assert len(data_files(f"{table.path}/day={MONDAY}")) >= 4
    assert len(data_files(f"{table.path}/day={TUESDAY}")) == 1


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_nulls_and_special_characters(table, file_format):
    texts = [
        None,
        "",
        " ",
        ' a, "b" ',
        "\\",
        '\\"',
        "#x",
        "null",
        "a\nb",
        "a\r\nb",
        "\t\U0001f695",
    ]
    schema = {"text": "string", "n": "int"}
    rows = [(text, n) for n, text in enumerate(texts)]
    table = replace(table, columns=schema, partition_by=(), file_format=file_format)
    table.overwrite(make_df(rows, schema))
    assert_same_rows(table.read(), rows)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(make_sample_df((MONDAY, 1)))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert collect_tuples(materialized_df) == [(MONDAY, 1)]


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    explicit_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(explicit_key)
    with default_settings(spark, {unset_key: "5", explicit_key: "999"}):
        with default_settings(spark, {unset_key: "5"}):
            pass
        assert (spark.conf.get(unset_key), spark.conf.get(explicit_key)) == (
            "5",
            original_value,
        )
    assert (spark.conf.get(unset_key, None), spark.conf.get(explicit_key)) == (
        None,
        original_value,
    )


def test_run_concurrently_completes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_literal_frame_preserves_schema_with_and_without_rows(spark):
    for rows in ([], [(MONDAY, None), (None, 2)]):
        df = literal_frame(spark, rows, SCHEMA)
        assert (df.dtypes, collect_tuples(df)) == (list(SCHEMA.items()), rows)


def test_folder_topic_assigns_offsets_without_reading_existing_messages(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path))
    payloads_df = make_df([("same",)] * 5, {"payload": "string"})
    topic.append(make_messages_df(make_message(3, "first")))
    topic.publish(payloads_df)
    with monkeypatch.context() as patch:
        patch.setattr(FolderTopic, "read", Mock(side_effect=AssertionError))
        topic.publish(payloads_df.limit(0))
        topic.publish(payloads_df.repartition(50))
    offsets = {row.msg_offset for row in topic.read().collect()}
    assert len(offsets) == 11 and max(offsets) < 10_000


def test_kafka_topic_subscribes_and_maps_records_to_messages(spark, monkeypatch):
    record_schema = {
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    records_df = make_df([("rides", 2, 40, "2025-03-09 02:30Z")], record_schema)
    mock_load = Mock(
        return_value=records_df.selectExpr("*", "encode('é', 'UTF-8') AS value")
    )
    monkeypatch.setattr(DataStreamReader, "load", mock_load)

    stream_df = KafkaTopic(spark, "broker.invalid:9092", "rides").stream()

    assert collect_tuples(stream_df) == [
        ("rides", 2, 40, datetime(2025, 3, 9, 2, 30), "é")
    ]
    expected_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "rides",
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()


def test_jdbc_warehouse_overwrites_tables_and_omits_credentials_from_repr(
    spark, monkeypatch
):
    mock_write, mock_read = Mock(), Mock()
    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_write)
    monkeypatch.setattr(DataFrameReader, "jdbc", mock_read)
    # The URL and password are dummy test values.
    url = "jdbc:postgresql://db.invalid/marts"
    credentials = {"password": "made-up"}
    warehouse = JdbcWarehouse(
        spark, url, credentials, connections=2, rows_per_insert=500
    )

    warehouse.replace("dim_date", make_sample_df())
    warehouse.read("dim_date")

    expected_properties = {"numPartitions": "2", "batchsize": "500", **credentials}
    mock_write.assert_called_once_with(
        url, "dim_date", mode="overwrite", properties=expected_properties
    )
    mock_read.assert_called_once_with(url, "dim_date", properties=credentials)
    assert "made-up" not in repr(warehouse)
