"""Tests for stored tables, scratch folders, the landing folder and topics."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.operators.lines import explode_file_lines
from ridegauge.sources import landing
from ridegauge.sources.scratch import (
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
)
from ridegauge.sources.stored import StoredTable
from ridegauge.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from ridegauge.streaming.files import SquareRates
from tests.compare import assert_rows
from tests.rows import make_df, write_files


def add_up(loads: DataFrame) -> DataFrame:
    return loads.groupBy("key", "tens").agg(F.sum("n").alias("n"))


@pytest.fixture
def counts(spark, tmp_path) -> StoredTable:
    """Return a stored table with one row in each of the partitions 0, 1 and null."""
    partition_by = {"tens": F.expr("key DIV 10")}
    table = StoredTable(
        spark,
        f"{tmp_path}/a table",
        "key bigint, n bigint, tens bigint",
        partition_by,
        add_up,
    )
    assert table.read().collect() == []
    table.append(make_df(spark, "key n", [(1, 1), (11, 1), (None, 1)]), "first")
    return table


def test_append_is_idempotent_and_merged_on_read(spark, counts):
    snapshot_df = counts.read()
    for _ in range(2):
        counts.append(
            make_df(spark, "key n", [(1, 5), (2, 5), (None, 5), (25, 5)]), "second"
        )
    assert_rows(
        counts.read(), [(1, 6, 0), (2, 5, 0), (11, 1, 1), (25, 5, 2), (None, 6, None)]
    )
    assert_rows(snapshot_df.drop("tens"), [(1, 1), (11, 1), (None, 1)])
    assert counts.read_load("second").count() == 4 and counts.superseded() == []


def test_replace_can_empty_a_partition(spark, counts):
    counts.replace(
        counts.read().limit(0), "second", lambda partition: partition["tens"] == "1"
    )
    assert_rows(counts.read().select("key"), [(1,), (None,)])
    assert [path.rpartition("first/")[2] for path in counts.superseded()] == ["tens=1"]


def test_failed_load_leaves_table_unchanged_and_can_be_retried(spark, counts):
    df = make_df(spark, "key n", [(7, 7)])
    with pytest.raises(PySparkException):
        counts.replace(
            df.withColumn("n", F.raise_error(F.lit("the task dies")).cast("long")),
            "second",
        )
    assert counts.read().count() == 3
    counts.replace(df, "second")
    assert_rows(counts.read(), [(7, 7, 0)])


def test_append_unseen_returns_same_rows_on_replay(spark, counts):
    for _ in range(2):
        inserted_df = counts.append_unseen(
            make_df(spark, "key n", [(1, 9), (2, 9)]), ["key"], "key", "second"
        )
        assert_rows(inserted_df, [(2, 9, 0)])
    assert counts.read().count() == 4


def test_append_unseen_deduplicates_input_and_treats_null_key_as_new(spark, counts):
    df = make_df(spark, "key n", [(1, 9), (2, 9), (25, 9), (None, 9)] * 2)
    inserted_df = counts.append_unseen(df, ["key"], "key", "second", has_copies=True)
    assert_rows(inserted_df, [(2, 9, 0), (25, 9, 2), (None, 9, None)])


def test_small_loads_are_compacted_and_load_history_is_preserved(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", max_loads=3)
    for i in [*range(50), 0, 1]:
        table.append(spark.range(i, i + 1, numPartitions=1), str(i))
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert_rows(table.read(), [(i,) for i in range(50)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert_rows(table.read_load("1"), [(1,)])


def test_load_id_with_path_traversal_is_rejected(counts):
    with pytest.raises(ValueError, match="load id"):
        counts.append(counts.read(), "../elsewhere")


def test_scratch_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_dir = Path(create_scratch_folder(spark).removeprefix("file:"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_dir.parent == Path(checkpoint_dir.removeprefix("file:"))
    with scratch_scope():
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert unscoped_dir.exists() and not scoped_file.exists()


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    scratch_df = materialize(spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (source_df, scratch_df)
    ]
    release(source_df, scratch_df)
    assert [file.exists() for file in files] == [True, False]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_list_files_includes_hidden_and_empty_files_at_any_depth(spark, tmp_path):
    expected = {"data.csv": "x", "data/_a.csv": "", "data-2/.b/c [1].csv": "é"}
    expected |= {f"data/many/{i}/deep/file.csv": "y" for i in range(300)}
    write_files(
        tmp_path,
        expected | {"data/a.CSV": "", "data/a.csv.tmp": "", "old/data/a.csv": ""},
    )
    bucket = landing.open_bucket(spark, str(tmp_path))
    assert_rows(
        landing.read_files(landing.list_files(spark, bucket), bucket).drop("start"),
        expected.items(),
    )
    assert (
        landing.list_files(
            spark, landing.open_bucket(spark, f"file://{tmp_path}", "data/many/29")
        ).count()
        == 11
    )


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./shared", f"file://{tmp_path}")
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        bucket = landing.open_bucket(spark, "/shared/bucket")
        job = SquareRates(spark, bucket, "/shared/job")
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
    assert (bucket.location, job.location) == (
        "viewfs://cluster/shared/bucket",
        "viewfs://cluster/shared/job",
    )
    assert (tmp_path / "job/ledger").is_dir()


def test_bucket_inherits_s3_settings_from_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint.region", "eu-west-1")
    assert landing.open_bucket(session, str(tmp_path)).s3_settings == {
        "region": "eu-west-1"
    }
    session.conf.set(
        "fs.s3a.aws.credentials.provider",
        "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider",
    )
    settings = landing.open_bucket(
        session, str(tmp_path), region="eu-west-3"
    ).s3_settings
    assert settings == {"region": "eu-west-3", "anonymous": True}
    fs, root = landing.Bucket("s3a://rides/raw", "data", settings).opened
    assert (fs.region, root) == ("eu-west-3", "rides/raw")


@pytest.mark.parametrize("chunk_bytes", [1, 7])
def test_chunked_read_returns_each_line_once(spark, tmp_path, chunk_bytes):
    lines = ["", "a", "", "", "é北" * 9, "b\rc", "sixsix", "", "last"]
    write_files(
        tmp_path,
        {"data/lf.csv": "\n".join(lines), "data/crlf.csv": "\r\n".join([*lines, ""])},
    )
    bucket = landing.open_bucket(spark, str(tmp_path))
    files = landing.read_files(landing.list_files(spark, bucket), bucket, chunk_bytes)
    assert_rows(
        explode_file_lines(files).select("line_text"), [(line,) for line in lines * 2]
    )


def test_folder_topic_assigns_unique_partition_and_offset_to_each_message(
    spark, tmp_path
):
    messages = make_df(
        spark, "payload object_key run_id", [("same", "data/a.csv", "1")] * 3
    )
    topic = open_topic(spark, str(tmp_path))
    staging_topic = FolderTopic(spark, str(tmp_path), "staging")
    for target, load_id in [
        (topic, "a"),
        (topic, "a"),
        (staging_topic, "a"),
        (topic, "b"),
    ]:
        target.publish(messages, load_id)
    assert (
        topic.read().select("partition_id", "record_offset").distinct().count()
        == topic.read().count()
        == 6
    )
    assert staging_topic.read().count() == 3


def test_task_retry_does_not_publish_duplicates(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")

    columns = "string(id) AS payload", "'data/a.csv' AS object_key", "'1' AS run_id"
    messages = spark.range(0, 50_000, numPartitions=2).selectExpr(*columns)
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(messages.mapInArrow(fail_on_first_attempt, messages.schema), "a")
    count_exprs = (
        "count(*)",
        "count(DISTINCT payload)",
        "count(DISTINCT partition_id, record_offset)",
    )
    assert_rows(topic.read().selectExpr(*count_exprs), [(50_000, 50_000, 50_000)])


def test_messages_round_trip_through_kafka_format(spark):
    messages = [("é,\r", "data/a.csv", "1"), ("", "data/b.csv", "2")]
    sent = to_kafka(make_df(spark, "payload object_key run_id", messages))
    assert sent.dtypes == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    received = from_kafka(
        sent.selectExpr(
            "*", "'t' AS topic", "3 AS partition", "9L AS offset", "now() AS timestamp"
        )
    )
    assert_rows(
        received.drop("appended_at"), [("t", 3, 9, *message) for message in messages]
    )


def test_kafka_topic_reads_from_earliest_offset_and_writes_with_acks_all(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092")
    assert isinstance(topic, KafkaTopic)
    assert topic.write_options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (
        topic.write_options["kafka.acks"],
        topic.read_options["startingOffsets"],
    ) == ("all", "earliest")
