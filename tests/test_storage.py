"""Test the bronze store, partitioned tables, batch logs and keyed tables."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedlake.sources import bronze
from feedlake.sources.batches import DEFAULT_BUCKETS, BatchLog, KeyedTable
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable
from feedlake.sources.workspace import create_local_dataframe
from tests.rows import at, data_files, documents, key, values

TIMESTAMPED_SCHEMA = "id int, seen timestamp_ntz, value string"
FIRST, SECOND = at(days=0), at(days=1)


def test_bronze_round_trip_preserves_content(spark, lake):
    contents = {
        key(): '{"a":\r\n"é😀"}\n',
        key(name="_hidden.json"): "",
        key("posts/50% off", name="a b.gz"): "plain",
        "posts/hot/year=2026/month=01/day=13/data.json": "{}",
    }
    assert lake.bronze.put(documents(spark, contents)) == 4
    assert dict(values(lake.bronze.read(), "object_key", "content")) == contents
    assert lake.bronze.read(["posts/50% off", "posts/absent"]).count() == 1


def test_bronze_tasks_limit_arrow_batch_size(spark, tmp_path, monkeypatch):
    max_batch_bytes = 6 << 20
    original_write_files = bronze._write_files

    def check_batch_size(batch):
        if batch.nbytes > max_batch_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        bronze,
        "_write_files",
        lambda root, batches: original_write_files(
            root, map(check_batch_size, batches)
        ),
    )
    session = spark.newSession()
    store = bronze.BronzeStore(session, str(tmp_path))
    pages_df = session.range(0, 300, 1, 1).selectExpr(
        "concat('posts/', id) AS object_key", "lpad(id, 65536, 'x') AS content"
    )
    assert store.put(pages_df) == 300
    read_batches = list(
        bronze._read_files(store.root, "", store.keys(["posts"]).toArrow().to_batches())
    )
    assert sum(map(len, read_batches)) == 300
    assert max(batch.nbytes for batch in read_batches) <= max_batch_bytes


def test_bronze_rejects_path_traversal_keys(spark, lake):
    with pytest.raises(Exception, match="not a plain relative path"):
        lake.bronze.put(documents(spark, {"../outside.json": "{}"}))


def test_replace_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), {"run_id": "string"}, ["tag"]
    )
    schema = "run_id string, tag string"
    assert table.read().collect() == []

    table.replace(
        create_local_dataframe(
            spark, [("old", "01"), ("old", "a/b"), ("old", "c")], schema
        )
    )
    table.replace(
        create_local_dataframe(spark, [("new", "a/b")], schema),
        covering=[("c",), ("absent",)],
    )
    assert values(table.read()) == [("new", "a/b"), ("old", "01")]
    assert values(table.read([("a/b",), ("absent",)])) == [("new", "a/b")]


def test_batch_log_deduplicates_batches_and_rows(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), TIMESTAMPED_SCHEMA, dated_by="seen")
    existing_row = (1, FIRST, None)
    new_row = (2, SECOND, "b")
    log.append(create_local_dataframe(spark, [existing_row], TIMESTAMPED_SCHEMA), "one")
    log.append(create_local_dataframe(spark, [new_row], TIMESTAMPED_SCHEMA), "one")
    appended_df = log.append_new(
        create_local_dataframe(
            spark, [existing_row, new_row, new_row], TIMESTAMPED_SCHEMA
        ),
        "two",
    )
    assert values(appended_df) == [new_row]

    reopened_log = BatchLog(spark, str(tmp_path), TIMESTAMPED_SCHEMA, dated_by="seen")
    assert reopened_log.applied() == {"one", "two"}
    assert values(reopened_log.read()) == [existing_row, new_row]
    assert len(reopened_log.read([SECOND.date()]).inputFiles()) == 1


def test_failed_append_is_not_committed(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="made-up failure"):
        log.append(
            spark.range(3).where(F.raise_error("made-up failure").isNull()), "one"
        )
    assert log.applied() == set()
    assert values(log.append(spark.range(1), "one")) == values(log.read()) == [(0,)]


def test_keyed_table_upserts_deletes_and_respects_max_layers(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), TIMESTAMPED_SCHEMA, ["id", "seen"], "seen", max_layers=2
    )

    def make_df(*rows):
        return create_local_dataframe(spark, rows, TIMESTAMPED_SCHEMA)

    table.upsert(
        make_df((1, FIRST, "a"), (2, FIRST, "a"), (None, FIRST, "a"), (1, SECOND, "a")),
        "0",
    )
    table.upsert(
        make_df((None, FIRST, None)),
        "1",
        replacing=make_df((2, FIRST, ""), (None, FIRST, "")),
    )
    for batch_id in "234":
        table.upsert(make_df((3, FIRST, batch_id)), batch_id)
    files_before = data_files(tmp_path)
    table.upsert(make_df((3, FIRST, "again")), "2")

    assert data_files(tmp_path) == files_before
    assert values(table.read()) == [
        (None, FIRST, None),
        (1, FIRST, "a"),
        (1, SECOND, "a"),
        (3, FIRST, "4"),
    ]
    active_files = table.read([FIRST.date()]).inputFiles()
    files_per_bucket = Counter(Path(file).parent.name for file in active_files)
    assert max(files_per_bucket.values()) <= 2
    with pytest.raises(ValueError, match="applied already"):
        table.upsert(make_df(), "4", "5")


def test_single_key_access_touches_one_bucket_after_fifty_batches(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "id bigint, value int", ["id"], max_layers=4
        )

    def get_buckets(files):
        return {Path(str(file)).parent.name for file in files}

    table = open_table()
    table.upsert(spark.range(100).withColumn("value", F.lit(0)), "0")
    assert len(get_buckets(initial_files := data_files(tmp_path))) == DEFAULT_BUCKETS
    for batch_id in range(1, 51):
        table.upsert(
            create_local_dataframe(spark, [(7, batch_id)], table.schema), str(batch_id)
        )
    assert len(get_buckets(data_files(tmp_path) - initial_files)) == 1

    opened_files = []
    original_read_text = Location.read_text
    monkeypatch.setattr(
        Location,
        "read_text",
        lambda file: opened_files.append(file) or original_read_text(file),
    )
    lookup_df = open_table().read(
        matching=create_local_dataframe(spark, [(7,)], "id int")
    )
    assert values(lookup_df) == [(7, 50)]
    assert (
        len(get_buckets(lookup_df.inputFiles())) == 1
        and len(lookup_df.inputFiles()) <= 4
    )
    assert len(opened_files) <= 16
    assert open_table().read().count() == 100 and len(open_table().applied()) == 51


def test_compaction_preserves_log_rows_and_drops_tombstones(spark, tmp_path):
    log = BatchLog(
        spark, str(tmp_path / "log"), TIMESTAMPED_SCHEMA, "seen", max_layers=2
    )
    rows = [(0, SECOND, "a"), *[(1, FIRST, "a")] * 4]
    for batch_id, batch in enumerate([rows[:2], rows[2:3], rows[3:]]):
        assert (
            values(
                log.append(
                    create_local_dataframe(spark, batch, TIMESTAMPED_SCHEMA),
                    str(batch_id),
                )
            )
            == batch
        )
    assert values(log.read()) == rows
    assert len(log.read([FIRST.date()]).inputFiles()) == 1

    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed"), TIMESTAMPED_SCHEMA, ["id"], max_layers=1
    )
    inserted_df = keyed_table.upsert(
        create_local_dataframe(spark, rows[:1], TIMESTAMPED_SCHEMA), "add"
    )
    keyed_table.upsert(
        create_local_dataframe(spark, [], TIMESTAMPED_SCHEMA),
        "remove",
        replacing=inserted_df,
    )
    assert keyed_table.read().inputFiles() == []
