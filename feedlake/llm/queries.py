"""Reports that run the corpus operators on a folder of tables, replacing long texts with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.decontamination import find_contamination
from feedlake.llm.language_model import train_language_model
from feedlake.llm.lines import find_common_lines
from feedlake.llm.mixing import count_copies, cyclic_weights, plan_mix
from feedlake.llm.near_duplicates import near_duplicate_classes
from feedlake.llm.page_archive import archive_pages, describe_archive
from feedlake.llm.repeats import deduplicate_substrings
from feedlake.llm.secret_scan import (
    PATTERN_KINDS,
    generate_labelled_samples,
    scan_secrets,
    train_randomness_model,
)
from feedlake.llm.tables import is_held_out, read_corpus_table, read_documents
from feedlake.llm.toxicity import THRESHOLD, train_toxicity_model
from feedlake.sources.workspace import resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual labels in the training split; the rest are held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").where(
        ~is_held_out(TOXICITY_FOLDS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out split."""
    documents = read_documents(spark, data_dir)
    model = train_toxicity_model(documents, training_labels(spark, data_dir))
    return documents.select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC files, then read them back and summarize each record."""
    folder = f"{resolve_output_folder(spark, out_dir)}/warc"
    archive_pages(read_corpus_table(spark, data_dir, "pages"), folder)
    return describe_archive(spark, folder)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages that also occur in an earlier document."""
    return deduplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a class id, the smallest id among its near duplicates."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items match."""
    documents = read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS bigint) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count secrets matching known patterns per document and list them with random-looking tokens."""
    documents = read_documents(spark, data_dir)
    model = train_randomness_model(generate_labelled_samples(documents))
    findings = scan_secrets(documents, model, whole_matches=True)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return findings.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that occur in ten or more documents."""
    return find_common_lines(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_lines",
        "CAST(size(dropped) AS bigint) AS n_dropped",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document under round-robin source weights of 5, 2 and 1."""
    documents = read_documents(spark, data_dir)
    plan = plan_mix(documents, cyclic_weights(SOURCE_WEIGHTS))
    return count_copies(documents, plan).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on the corpus and flag the held-out split."""
    documents = read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
