"""Archive web pages as WARC files with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.expressions import left_join_lookup
from feedlake.llm.warc import read_warc, write_warc
from feedlake.operators.joins import lookup_join
from feedlake.sources.workspace import broadcast_if_small, materialize

MIN_REVISIT_BYTES = 100

# The WARC content type for HTTP responses and the profile for identical-payload revisits.
_HTTP_RESPONSE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
    **options: object,
) -> None:
    """Write one record per row of `page_id`, `url` and `html`, passing `options` to `write_warc`.

    Among pages with an identical payload of at least `min_revisit_bytes`, the smallest id becomes
    the response record and the rest become revisits. Only digests are grouped to find duplicates.

    The payload is the UTF-8 encoded HTML, with null treated as empty. A null id or URL omits that
    header, and null ids sort last. Line breaks in URLs are percent-encoded. Duplicate rows produce
    duplicate records, other columns are ignored, and empty input produces an empty folder.
    """
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    duplicates = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    joined, first_id_col = left_join_lookup(
        hashed, F.col("digest"), broadcast_if_small(duplicates.drop("pages"))
    )
    is_revisit = F.col(first_id_col).isNotNull() & ~F.col(first_id_col).eqNullSafe(
        F.col("page_id")
    )
    http_head = F.concat(
        F.lit(_HTTP_HEAD), F.length("payload").cast("string"), F.lit("\r\n\r\n")
    )
    records = joined.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(date, F.col("page_id")).alias("record_id"),
        F.lit(date).alias("date"),
        F.expr("replace(replace(url, chr(13), '%0D'), chr(10), '%0A')").alias(
            "target_uri"
        ),
        F.lit(_HTTP_RESPONSE).alias("content_type"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id(date, F.col(first_id_col))).alias("refers_to"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.col("page_id").cast("string"),
        http_head.cast("binary").alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path, **options)


def describe_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per record.

    Size and SHA-256 are computed from the stored payloads. A revisit gets these, and the page id it
    refers to, from its response record; they are null if that record is missing from the archive.
    """
    responses = read_warc(
        spark,
        path,
        "record_type string, record_id string, page_id string, payload binary",
    )
    response_stats = materialize(
        responses.where("record_type = 'response'").selectExpr(
            "record_id",
            "CAST(page_id AS bigint) AS page_id",
            "CAST(length(payload) AS bigint) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
        )
    )
    revisits = (
        read_warc(spark, path, "record_type string, refers_to string, page_id string")
        .where("record_type = 'revisit'")
        .selectExpr(
            "refers_to AS record_id",
            "CAST(page_id AS bigint) AS page_id",
            "record_type",
        )
    )
    targets = (
        response_stats.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = lookup_join(revisits, targets, ["record_id"], "left")
    return response_stats.unionByName(resolved, allowMissingColumns=True).drop(
        "record_id"
    )


def _record_id(date: str, page_id: Column) -> Column:
    """Derive a UUID from the date, page id and payload digest so task retries write the same id."""
    hex_digest = F.md5(F.concat_ws(" ", F.lit(date), page_id.cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(...).(...)(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
