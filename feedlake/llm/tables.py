"""Schemas and readers for the corpus tables, each stored as a Parquet file or directory."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sources.files import Location
from feedlake.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SMALL_FILE_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file to use all cores, not one task."""
    documents = read_corpus_table(spark, data_dir, "documents")
    files = documents.inputFiles()
    if len(files) != 1 or Location(spark, unquote(files[0])).size() > _SMALL_FILE_BYTES:
        return documents
    return documents.repartition(spark.sparkContext.defaultParallelism)


def is_held_out(folds: int, fold: int = 2) -> Column:
    """Return whether a row's `doc_id` is in the holdout fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )
