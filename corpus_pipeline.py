"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory,
from which it may read the labels or the benchmark. All stages preserve every column. See the
operators in `feedlake.llm` for how nulls, duplicate rows and empty input are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm.decontamination import decontaminate
from feedlake.llm.lines import drop_common_lines
from feedlake.llm.mixing import cyclic_weights, mix, plan_mix
from feedlake.llm.near_duplicates import drop_near_duplicates
from feedlake.llm.queries import SOURCE_WEIGHTS, training_labels
from feedlake.llm.tables import read_corpus_table, read_documents
from feedlake.llm.toxicity import drop_toxic, train_toxicity_model
from feedlake.session import step
from feedlake.sources.workspace import resolve_output_folder, save_table, staging


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on this corpus."""
    return drop_toxic(docs, train_toxicity_model(docs, training_labels(spark, sf_dir)))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. A document may end up empty."""
    return drop_common_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster; empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, numbering document copies in `copy`."""
    return mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet, and return the final one."""
    docs = read_documents(spark, sf_dir)
    output_root = resolve_output_folder(spark, out_dir)
    for name, stage in STAGES:
        with step(spark, name), staging():
            docs = save_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
