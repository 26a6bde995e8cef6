"""Metrics for blind tests, in which users rate items without seeing the predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.times import truncate_to_week
from feedlake.functions.vectors import squared_norm, vector_sum
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import top_k
from feedlake.operators.running import RunningAggregate, with_running_aggregates
from feedlake.ratings.current import get_first_ratings, mode_sql
from feedlake.recommend.tastes import read_community_vectors, with_vectors
from feedlake.session import run_concurrently
from feedlake.sources.tables import read_table
from feedlake.sources.workspace import (
    checkpoint,
    create_local_dataframe,
    resolve_output_folder,
    save_table,
)

COLD_START_ACCURACY_TARGET = 0.6
WARM_START_ACCURACY_TARGET = 0.75
DIVERSITY_TARGET = 0.7

_IS_ANSWERED = "answer IN (1, -1)"
_IS_CORRECT = "answer = predicted"


def score_sessions(trials: DataFrame) -> DataFrame:
    """Compute each session's confusion matrix and metrics; a zero denominator gives null."""
    return (
        trials.groupBy("session_id", "user_id")
        .agg(
            F.count("*").alias("asked"),
            F.expr("count_if(predicted = 1 AND answer = 1) AS true_likes"),
            F.expr("count_if(predicted = 1 AND answer = -1) AS false_likes"),
            F.expr("count_if(predicted = -1 AND answer = -1) AS true_dislikes"),
            F.expr("count_if(predicted = -1 AND answer = 1) AS false_dislikes"),
            F.expr(
                f"avg(int({_IS_CORRECT})) FILTER (WHERE {_IS_ANSWERED}) AS accuracy"
            ),
        )
        .selectExpr(
            "* EXCEPT (accuracy)",
            "try_divide(true_likes, true_likes + false_likes) AS like_precision",
            "try_divide(true_dislikes, true_dislikes + false_dislikes) AS dislike_precision",
            "try_divide(true_likes, true_likes + false_dislikes) AS like_recall",
            "accuracy",
            "(accuracy > 0.5) IS TRUE AS beats_chance",
        )
    )


def answers_to_ratings(trials: DataFrame, item_col: str) -> DataFrame:
    """Convert the answers for one item type, including skips, to rating log rows."""
    return trials.where(f"answer IS NOT NULL AND {item_col} IS NOT NULL").selectExpr(
        "user_id", item_col, "answer AS rating", "asked_at AS rated_at"
    )


def validation_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each blind test session and write its answers as new training ratings."""
    trials = read_table(spark, data_dir, "validation_trials")
    out_dir = resolve_output_folder(spark, out_dir)
    run_concurrently(
        spark,
        lambda: save_table(
            answers_to_ratings(trials, "community_name"),
            f"{out_dir}/new_community_ratings",
        ),
        lambda: save_table(
            answers_to_ratings(trials, "post_id"), f"{out_dir}/new_post_ratings"
        ),
    )
    return score_sessions(trials)


def learning_curve(
    trials: DataFrame,
    rating_log: DataFrame,
    band_width: int = 10,
    max_ratings: int = 100,
) -> DataFrame:
    """Compute accuracy by variant and `band`, the bucketed count of previously rated communities.

    Each trial is compared only with the few timestamps at which its user entered a new band.
    """
    band_transitions = (
        top_k(
            get_first_ratings(rating_log, "community_name"),
            ["user_id"],
            ["rated_at"],
            max_ratings,
        )
        .where(f"place % {band_width} = 0")
        .groupBy("user_id")
        .agg(F.collect_list("rated_at").alias("promoted_at"))
    )
    band = F.expr(
        f"{band_width} * zeroifnull(array_size(filter(promoted_at, at -> at < asked_at)))"
    )
    target = F.when(F.col("mode") == "cold", COLD_START_ACCURACY_TARGET).when(
        F.col("mode") == "warm", WARM_START_ACCURACY_TARGET
    )
    return (
        lookup_join(trials.where(_IS_ANSWERED), band_transitions, ["user_id"], "left")
        .withColumn("band", band)
        .groupBy("variant", "band", F.expr(mode_sql("band")).alias("mode"))
        .agg(
            F.count("*").alias("trials"),
            F.expr(f"count_if({_IS_CORRECT}) AS correct"),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("trials"))
        .withColumn("meets_target", F.col("accuracy") > target)
    )


def accuracy_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy by user rating count against the cold-start and warm-start targets."""
    trials = read_table(spark, data_dir, "validation_trials")
    return learning_curve(trials, read_table(spark, data_dir, "community_ratings"))


def accuracy_by_week(trials: DataFrame) -> DataFrame:
    """Compute weekly accuracy per variant, its 95% CI lower bound and week-over-week change.

    A user's trials are correlated, so the standard error is clustered by user. The bound is null
    if there is only one user. The change is null if the previous week had no trials.
    """
    week_window = Window.partitionBy("variant").orderBy("week_start")
    user_counts = (
        trials.where(_IS_ANSWERED)
        .groupBy("variant", truncate_to_week("asked_at").alias("week_start"), "user_id")
        .agg(F.count("*").alias("n"), F.expr(f"count_if({_IS_CORRECT}) AS hits"))
    )
    accuracy = "(sum(hits) / sum(n))"
    residual_sum_squares = f"sum(pow(hits, 2)) - {accuracy} * (2 * sum(1D * hits * n) - {accuracy} * sum(pow(n, 2)))"
    std_error = f"sqrt(try_divide(count(*), count(*) - 1) * round(greatest({residual_sum_squares}, 0), 9)) / sum(n)"
    has_previous_week = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    return (
        user_counts.groupBy("variant", "week_start")
        .agg(
            F.sum("n").alias("trials"),
            F.sum("hits").alias("correct"),
            F.expr(f"{accuracy} AS accuracy"),
            F.expr(f"{accuracy} - 1.96 * {std_error} AS at_least"),
        )
        .withColumn(
            "change",
            F.when(
                has_previous_week,
                F.col("accuracy") - F.lag("accuracy").over(week_window),
            ),
        )
    )


def weekly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each recommender variant's weekly accuracy to detect degradation."""
    return accuracy_by_week(read_table(spark, data_dir, "validation_trials"))


def threshold_curve(trials: DataFrame) -> DataFrame:
    """Compute metrics per variant and distinct score, predicting a like at or above that score."""
    valid_trials = trials.where(
        f"{_IS_ANSWERED} AND abs(like_score) < double('Infinity')"
    )
    threshold_counts = checkpoint(
        valid_trials.groupBy("variant", F.col("like_score").alias("threshold")).agg(
            F.expr("count_if(answer = 1) AS likes"),
            F.expr("count_if(answer = -1) AS dislikes"),
        )
    )
    running_sums = {
        "true_likes": RunningAggregate("sum", F.col("likes")),
        "false_likes": RunningAggregate("sum", F.col("dislikes")),
    }
    curve = with_running_aggregates(
        threshold_counts, ["variant"], [F.desc("threshold")], running_sums
    )
    totals = threshold_counts.groupBy("variant").agg(
        F.sum("likes").alias("all_likes"), F.sum("dislikes").alias("all_dislikes")
    )
    return lookup_join(curve, totals, ["variant"]).selectExpr(
        "variant",
        "threshold",
        *running_sums,
        "try_divide(true_likes, true_likes + false_likes) AS like_precision",
        "try_divide(true_likes, all_likes) AS like_recall",
        "try_divide(false_likes, all_dislikes) AS false_alarm_rate",
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false positive rate per variant at every score threshold."""
    return threshold_curve(read_table(spark, data_dir, "validation_trials"))


def compare_variants(trials: DataFrame) -> DataFrame:
    """Run Welch's t-test on per-user accuracy, 'candidate' versus 'control', for each `scope`.

    The unit of analysis is the user, since a user's trials are not independent. Users who answered
    under both variants are excluded.
    """
    scopes = {
        "community": "community_name IS NOT NULL",
        "post": "community_name IS NULL",
        "all": "true",
    }
    variants = ["control", "candidate"]
    accuracies = (
        trials.where(F.expr(_IS_ANSWERED) & F.col("variant").isin(variants))
        .groupBy("user_id")
        .agg(
            F.min("variant").alias("variant"),
            F.max("variant").alias("other_variant"),
            *[
                F.expr(f"avg(int({_IS_CORRECT})) FILTER (WHERE {predicate})").alias(
                    scope
                )
                for scope, predicate in scopes.items()
            ],
        )
        .where("variant = other_variant")
        .unpivot("variant", list(scopes), "scope", "accuracy")
    )
    agg_exprs = [
        F.expr(
            f"{agg_func}(accuracy) FILTER (WHERE variant = '{variant}') AS {variant}_{name}"
        )
        for name, agg_func in (
            ("users", "count"),
            ("mean", "avg"),
            ("variance", "var_samp"),
        )
        for variant in variants
    ]
    all_scopes = create_local_dataframe(
        trials.sparkSession, [(scope,) for scope in scopes], "scope string"
    )
    return (
        accuracies.unionByName(all_scopes, allowMissingColumns=True)
        .groupBy("scope")
        .agg(*agg_exprs)
        .selectExpr(
            "* EXCEPT (control_variance, candidate_variance)",
            "candidate_mean - control_mean AS difference",
            """sqrt(try_divide(control_variance, control_users)
                + try_divide(candidate_variance, candidate_users)) AS std_error""",
        )
        .withColumn("t_value", F.try_divide("difference", "std_error"))
    )


def variant_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-user accuracy between two recommender variants and report the t-statistic."""
    return compare_variants(read_table(spark, data_dir, "validation_trials"))


def score_diversity(
    trials: DataFrame, categories: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute the mean pairwise diversity of the communities predicted as likes in each session.

    Avoids a self-join: same-category pairs are derived from category counts, and the sum of pairwise
    cosine similarities equals the squared norm of the vector sum minus the number of vectors.
    """
    predicted_likes = (
        trials.where("predicted = 1 AND community_name IS NOT NULL")
        .select("session_id", "community_name")
        .distinct()
    )
    category_stats = (
        lookup_join(predicted_likes, categories, ["community_name"], "left")
        .groupBy("session_id", "category")
        .agg(F.count("*").alias("listed"), F.count("category").alias("labelled"))
        .groupBy("session_id")
        .agg(
            F.sum("listed").alias("listed"),
            F.sum("labelled").alias("labelled"),
            F.expr("sum(labelled * labelled) AS alike"),
        )
    )
    vector_stats = (
        with_vectors(predicted_likes, vectors)
        .groupBy("session_id")
        .agg(F.count("*").alias("embedded"), vector_sum("vector").alias("total"))
        .withColumn("square", squared_norm("total"))
    )
    return (
        category_stats.join(vector_stats, "session_id", "left")
        .selectExpr(
            "session_id",
            "listed",
            "labelled",
            """try_divide(labelled * labelled - alike, labelled * (labelled - 1))
                AS category_diversity""",
            "1 - try_divide(square - embedded, embedded * (embedded - 1)) AS vector_diversity",
        )
        .withColumn(
            "meets_target",
            F.expr(f"(category_diversity > {DIVERSITY_TARGET}D) IS TRUE"),
        )
    )


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the diversity of each logged recommendation list by category and by embedding."""
    return score_diversity(
        read_table(spark, data_dir, "validation_trials"),
        read_table(spark, data_dir, "community_categories"),
        read_community_vectors(spark, data_dir),
    )
