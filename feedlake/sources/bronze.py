"""The bronze layer: one raw document per file, addressed by object key.

Spark's file sink cannot control file names, and its file index holds the full listing on the driver,
skips empty files and ignores names that start with an underscore. Bronze has billions of small
files, each of which must be accounted for, so tasks list, read and write them directly.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.keys import parse_key
from feedlake.session import use_small_batches
from feedlake.sources.files import Location, resolve_arrow_file_system
from feedlake.sources.workspace import counted, create_local_dataframe

# Internal directories next to the sources: a journal of written keys, and in-progress files.
_JOURNAL_DIR = "_journal"
_STAGING_DIR = "_drafts"

# Keys are listed in three stages, separated by shuffles: days, then hours, then files.
_DAY_PARTITION_DEPTH = 5
_BATCH_BYTES = 4 << 20
_BATCH_KEYS = 10_000
_TRIGGER_BYTES = 256 << 20
_MAX_CONCURRENT_READS = 16
_FILES_PER_TASK = 20_000
_ENTRY_SCHEMA = pa.schema({"object_key": pa.string(), "is_folder": pa.bool_()})
_DOCUMENT_SCHEMA = pa.schema({"object_key": pa.string(), "content": pa.string()})

Batches = Iterator[pa.RecordBatch]


class BronzeStore:
    """A store of raw documents under a root path on a local or shared disk, HDFS, S3 or GCS."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).qualified()

    def put(self, documents: DataFrame) -> int:
        """Write each row's `content` to its `object_key` and return the number of files written.

        Keys must be unique. Each file is written atomically, so task retries are safe.
        Null content produces an empty file. Each call uses its own journal directory, so multiple
        streams can write concurrently.
        """
        use_small_batches(documents.sparkSession)
        observation = Observation()
        (
            documents.selectExpr(
                "object_key", "binary(coalesce(content, '')) AS content"
            )
            .mapInArrow(partial(_write_files, self.root), "object_key string")
            .observe(observation, F.count("*").alias("files"))
            .write.parquet(f"{self.root}/{_JOURNAL_DIR}/{uuid4().hex}")
        )
        return observation.get["files"]

    def keys(self, dirs: DataFrame | Sequence[str] | None = None) -> DataFrame:
        """List the `object_key` of every file, optionally only under the given directories."""
        depths = (_DAY_PARTITION_DEPTH, 1, None) if dirs is None else (None,)
        if not isinstance(dirs, DataFrame):
            paths = [""] if dirs is None else dirs
            dirs = create_local_dataframe(
                self.spark, [(path,) for path in paths], "folder string"
            )
        entries_df = dirs.selectExpr("folder AS object_key", "true AS is_folder")
        for depth in depths:
            entries_df = self._scatter(entries_df).mapInArrow(
                partial(_list_entries, self.root, depth),
                "object_key string, is_folder boolean",
            )
        return entries_df.select("object_key")

    def get(self, keys: DataFrame, ending: str = "") -> DataFrame:
        """Read files by key, returning the key, its parsed fields and the `content`.

        Content is null for invalid UTF-8 and for keys without the `ending` suffix, which are not
        opened.
        """
        keys_df, num_keys = counted(keys.select("object_key"))
        unique_keys_df = self._scatter(
            keys_df, at_least=num_keys // _FILES_PER_TASK
        ).distinct()
        files_df = unique_keys_df.mapInArrow(
            partial(_read_files, self.root, ending), "object_key string, content string"
        )
        return files_df.withColumns(parse_key("object_key"))

    def read(
        self, dirs: DataFrame | Sequence[str] | None = None, ending: str = ""
    ) -> DataFrame:
        """Read every file, optionally only under the given directories. See `get`."""
        return self.get(self.keys(dirs), ending)

    def arrivals(self, watch_folders: bool = False) -> DataFrame:
        """Return a stream of the `object_key` of new files, which may contain duplicates.

        The journal records every file written by `put`, including overwrites. `watch_folders`
        also discovers files from external writers, at the cost of listing all of bronze
        on every trigger.
        """
        journal_path = f"{self.root}/{_JOURNAL_DIR}"
        Location(self.spark, journal_path).make_folder()
        reader = self.spark.readStream.schema("object_key string")
        journal_df = reader.option("maxBytesPerTrigger", _TRIGGER_BYTES).parquet(
            journal_path, recursiveFileLookup=True
        )
        if not watch_folders:
            return journal_df
        listing_df = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length long, content binary"
            )
            .options(
                recursiveFileLookup="true", pathGlobFilter="*.json", maxFileAge="36500d"
            )
            .load(f"{self.root}/*/*/year=*/month=*/day=*")
        )
        relative_path = F.substr("path", F.lit(len(self.root) + 2))
        return journal_df.union(listing_df.select(relative_path.alias("object_key")))

    def _scatter(self, keys: DataFrame, at_least: int = 0) -> DataFrame:
        # Keys are small but costly to process, so fix the partition count to avoid AQE coalescing.
        num_partitions = max(
            at_least,
            self.spark.sparkContext.defaultParallelism,
            int(self.spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
        )
        return keys.repartition(num_partitions, "object_key")


def _write_files(root: str, batches: Batches) -> Batches:
    fs, base_path = resolve_arrow_file_system(root)
    is_hierarchical = fs.type_name in ("local", "hdfs")
    if is_hierarchical:
        fs.create_dir(f"{base_path}/{_STAGING_DIR}")
    for batch in batches:
        for key, content in zip(
            batch["object_key"].to_pylist(), batch["content"], strict=True
        ):
            if {"", ".", ".."} & set(key.split("/")):
                raise ValueError(f"object key {key!r} is not a plain relative path")
            path = f"{base_path}/{key}"
            # Object store uploads are atomic; elsewhere, write a staging file and rename it.
            write_path = (
                f"{base_path}/{_STAGING_DIR}/{uuid4().hex}" if is_hierarchical else path
            )
            with fs.open_output_stream(write_path, compression=None) as stream:
                stream.write(content.as_buffer())
            if is_hierarchical:
                fs.create_dir(path.rpartition("/")[0])
                fs.move(write_path, path)
        yield batch.select(["object_key"])


def _list_entries(root: str, depth: int | None, batches: Batches) -> Batches:
    fs, base_path = resolve_arrow_file_system(root)

    def walk(key: str, is_dir: bool, level: int) -> Iterator[dict]:
        if not is_dir or level == depth:
            yield {"object_key": key, "is_folder": is_dir}
            return
        recursive = depth is None
        dir_path = f"{base_path}/{key}".rstrip("/")
        selector = arrow_fs.FileSelector(
            dir_path, allow_not_found=True, recursive=recursive
        )
        for entry in fs.get_file_info(selector):
            child_key = entry.path[len(base_path) + 1 :]
            if entry.is_file or not (
                recursive or child_key in (_JOURNAL_DIR, _STAGING_DIR)
            ):
                yield from walk(child_key, not entry.is_file, level + 1)

    entries = []
    for batch in batches:
        for row in batch.to_pylist():
            for entry in walk(row["object_key"], row["is_folder"], 0):
                entries.append(entry)
                if len(entries) == _BATCH_KEYS:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                    entries = []
    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _read_files(root: str, ending: str, batches: Batches) -> Batches:
    fs, base_path = resolve_arrow_file_system(root)

    def read_document(key: str) -> dict:
        content = None
        if key.endswith(ending):
            with fs.open_input_file(f"{base_path}/{key}") as stream, suppress(
                UnicodeDecodeError
            ):
                content = stream.read().decode()
        return {"object_key": key, "content": content}

    keys = (key for batch in batches for key in batch["object_key"].to_pylist())
    documents, buffered_size = [], 0
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        # Concurrent reads hide remote storage latency; on a local disk they only add overhead.
        map_fn = map if fs.type_name == "local" else pool.map
        for key_chunk in batched(keys, _MAX_CONCURRENT_READS):
            for document in map_fn(read_document, key_chunk):
                documents.append(document)
                buffered_size += len(document["object_key"]) + len(
                    document["content"] or ""
                )
            if buffered_size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(documents, _DOCUMENT_SCHEMA)
                documents, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(documents, _DOCUMENT_SCHEMA)
