"""Community category classifier trained on the text of hand-labelled communities.

Each community is represented as a TF-IDF vector and assigned the category with the nearest centroid
(Rocchio classification). Vectors are stored as (community, term) rows, so neither the vocabulary nor
a large community's text is collected on one node. Centroids are robust to minor label noise.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.numbers import SCORE_DECIMALS
from feedlake.functions.text import has_text, terms
from feedlake.operators.joins import lookup_join
from feedlake.schemas import COMMUNITIES, POSTS
from feedlake.sources.tables import read_snapshots, read_table
from feedlake.sources.workspace import checkpoint, resolve_output_folder, save_table

log = logging.getLogger(__name__)

# Hold out 25% of the labelled communities for testing, based on a hash of the name.
_TRAIN_TEST_SPLIT_SQL = """CASE WHEN label IS NULL THEN 'unlabelled'
    WHEN left(sha2(community_name, 256), 1) < '4' THEN 'test' ELSE 'train' END"""


def count_terms(posts: DataFrame, communities: DataFrame) -> DataFrame:
    """Count distinct `texts` per community and `term`, using a null term for texts with no terms."""
    texts = posts.selectExpr(
        "community_name", "concat_ws(' ', title, body) AS text"
    ).union(
        communities.selectExpr("community_name", "concat_ws(' ', title, description)")
    )
    return (
        texts.where(has_text("community_name"))
        .distinct()
        .select(
            "community_name",
            F.explode_outer(F.array_distinct(terms("text"))).alias("term"),
        )
        .groupBy("community_name", "term")
        .agg(F.count("*").alias("texts"))
    )


def fit_centroids(term_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the class centroids, returning a `weight` per `term` and `label`.

    Rows with a null term hold label counts, used as a fallback for communities with no known terms.
    """
    examples = lookup_join(
        term_counts.where("term IS NOT NULL"), labels, ["community_name"]
    )
    idf = examples.groupBy("term").agg(
        F.ln((labels.count() + 1) / F.count("*")).alias("idf")
    )
    tf_idf = F.expr("ln(1 + texts) * idf")
    weighted = lookup_join(examples, idf, ["term"]).withColumn("weight", tf_idf)
    sums = (
        _l2_normalize_by_key(checkpoint(weighted), "community_name")
        .groupBy("term", "idf", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    centroids = _l2_normalize_by_key(sums, "label").selectExpr(
        "term", "label", "weight * idf AS weight"
    )
    return centroids.union(
        labels.groupBy("label").count().selectExpr("NULL", "label", "count")
    )


def with_prediction(
    communities: DataFrame, term_counts: DataFrame, model: DataFrame
) -> DataFrame:
    """Add the nearest centroid's label as `predicted`, falling back to the majority class."""
    predictions = (
        lookup_join(term_counts.where("term IS NOT NULL"), model, ["term"])
        .groupBy("community_name", "label")
        .agg(
            F.round(F.expr("sum(ln(1 + texts) * weight)"), SCORE_DECIMALS).alias(
                "score"
            )
        )
        .groupBy("community_name")
        .agg(F.expr("min_by(label, struct(-score, label)) AS predicted"))
    )
    majority_class_row = (
        model.where("term IS NULL")
        .selectExpr("min_by(label, struct(-weight, label))")
        .first()
    )
    return communities.join(predictions, "community_name", "left").withColumn(
        "predicted", F.coalesce("predicted", F.lit(majority_class_row[0]))
    )


def category_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the category classifier, save the model and predictions, and log test accuracy."""
    out_dir = resolve_output_folder(spark, out_dir)
    snapshots = [
        read_snapshots(spark, data_dir, entity) for entity in (POSTS, COMMUNITIES)
    ]
    term_counts = checkpoint(count_terms(*snapshots))
    labels = read_table(spark, data_dir, "community_categories").toDF(
        "community_name", "label"
    )
    communities = checkpoint(
        term_counts.select("community_name")
        .distinct()
        .join(labels, "community_name", "left")
        .selectExpr("community_name", f"{_TRAIN_TEST_SPLIT_SQL} AS split", "label")
    )

    centroids = fit_centroids(
        term_counts, communities.where("split = 'train'").drop("split")
    )
    model = save_table(centroids, f"{out_dir}/category_model")
    predictions = save_table(
        with_prediction(communities, term_counts, model), f"{out_dir}/categories"
    )
    test_metrics = predictions.where("split = 'test'").selectExpr(
        "avg(int(predicted = label))", "count(*)"
    )
    log.info("accuracy %s on %d test communities", *test_metrics.first())
    return predictions


def _l2_normalize_by_key(df: DataFrame, key: str) -> DataFrame:
    """Scale the `weight` values of each key to unit L2 norm."""
    norms = df.groupBy(key).agg(F.expr("sqrt(sum(weight * weight)) AS length"))
    return lookup_join(df, norms, [key]).withColumn(
        "weight", F.try_divide("weight", "length")
    )
