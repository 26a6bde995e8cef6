"""Sentiment and abuse classifiers for posts, trained on manually labelled data."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.numbers import PREDICTION_DECIMALS, wilson_lower_bound
from feedlake.functions.text import has_text
from feedlake.functions.times import truncate_to_week
from feedlake.session import run_concurrently
from feedlake.sources.files import Location
from feedlake.sources.tables import read_table
from feedlake.sources.workspace import (
    broadcast_if_small,
    checkpoint,
    resolve_output_folder,
    publish,
)

# One in this many labelled posts is held out for model evaluation.
TEST_SPLIT_MODULUS = 5

_NUM_FEATURES = 1 << 16
_MODELS = ("mood", "abuse")

# Digits and symbols used to obfuscate words, and the letters they map to.
_LEETSPEAK_MAPPING = ("013457@$", "oieastas")
_NEGATION = r"\b(?:not|no|never|hardly|nothing|\w+n't)\b([^.,;:!?\n]*)"
_WORD = r"[\p{L}\p{N}']+"


@dataclass(frozen=True)
class MoodModels:
    """Logistic regression models over hashed post n-grams. A model is None if it had no labels."""

    mood: LogisticRegressionModel | None
    abuse: LogisticRegressionModel | None

    @classmethod
    def fit(cls, labelled: DataFrame, path: str, penalty: float = 1.0) -> "MoodModels":
        """Train and save the models on posts labelled with `mood` (-1, 0 or 1) and `abusive`.

        Either label may be null.
        """
        examples = checkpoint(
            _with_features(labelled).select("features", "mood", "abusive")
        )

        def train(name: str, label_expr: str, family: str) -> None:
            train_df = examples.selectExpr(
                "features", f"double({label_expr}) AS label"
            ).dropna()
            if count := train_df.count():
                params = {
                    "regParam": penalty / count,
                    "standardization": False,
                    "maxIter": 40,
                }
                LogisticRegression(family=family, **params).fit(train_df).save(
                    f"{path}/{name}"
                )

        run_concurrently(
            labelled.sparkSession,
            lambda: train(
                "mood", "if(mood IN (-1, 0, 1), mood + 1, NULL)", "multinomial"
            ),
            lambda: train("abuse", "abusive", "binomial"),
        )
        return cls.load(labelled.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MoodModels":
        """Load the saved models from `path`."""
        folder = Location(spark, path)
        load = LogisticRegressionModel.load
        return cls(
            *[load(f"{path}/{name}") if folder.has(name) else None for name in _MODELS]
        )

    def judge(self, posts: DataFrame) -> DataFrame:
        """Add the predicted `mood`, its expected value `mood_score`, and `abuse_chance`.

        If the corresponding model is missing, posts default to neutral or non-abusive.
        """
        scored = _with_probabilities(
            _with_features(posts), self.mood, "moods", [0.0, 1.0, 0.0]
        )
        scored = _with_probabilities(scored, self.abuse, "manners", [1.0, 0.0])
        return scored.select(
            *posts.columns,
            F.expr("int(array_position(moods, array_max(moods)) - 2) AS mood"),
            F.round(F.expr("moods[2] - moods[0]"), PREDICTION_DECIMALS).alias(
                "mood_score"
            ),
            F.round(F.col("manners")[1], PREDICTION_DECIMALS).alias("abuse_chance"),
        )


def post_moods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the models, then write each post's sentiment and abuse probability.

    Posts marked `held_out` are excluded from training.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    is_held_out = F.pmod(F.xxhash64("post_id"), TEST_SPLIT_MODULUS) == 0
    posts = read_table(spark, data_dir, "post_texts").withColumn(
        "held_out", is_held_out
    )
    labels = read_table(spark, data_dir, "post_labels").where(~is_held_out)
    labelled = posts.join(broadcast_if_small(labels), "post_id")
    models = MoodModels.fit(labelled, f"{out_dir}/mood_models")
    return publish(models.judge(posts).drop("title", "body"), out_dir, "post_moods")


def aggregate_weekly_sentiment(
    scored_posts: DataFrame, tolerance: float = 1.5
) -> DataFrame:
    """Aggregate mean sentiment and abuse rate by community and week, with site-wide baselines.

    `is_hostile` is set if the lower bound of the abuse rate's 95% Wilson interval exceeds
    `tolerance` times the site-wide rate, so one or two posts do not flag a small community.
    """
    weekly_stats = checkpoint(
        scored_posts.groupBy(
            "community_name", truncate_to_week("published_at").alias("week_start")
        ).agg(
            F.count("*").alias("posts"),
            F.avg("mood_score").alias("mood"),
            F.expr("count_if(abuse_chance >= 0.5) AS abusive_posts"),
        )
    )
    site_stats = weekly_stats.groupBy("week_start").agg(
        F.expr("sum(mood * posts) / sum(posts) AS site_mood"),
        F.expr("sum(abusive_posts) / sum(posts) AS site_abusive_share"),
    )
    rate_lower_bound = wilson_lower_bound("abusive_posts", "posts")
    is_hostile = rate_lower_bound > tolerance * F.col("site_abusive_share")
    return (
        weekly_stats.where(has_text("community_name"))
        .join(site_stats, "week_start")
        .withColumn("abusive_share", F.col("abusive_posts") / F.col("posts"))
        .withColumn("is_hostile", is_hostile & (F.col("abusive_posts") > 1))
    )


def community_climate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report weekly sentiment per community and flag abuse rates far above the site-wide rate."""
    return aggregate_weekly_sentiment(post_moods(spark, data_dir, out_dir))


def _extract_ngrams() -> Column:
    """Extract a post's unigrams and bigrams, plus a prefixed token for each negated word."""
    text = F.translate(F.lower(F.concat_ws("\n", "title", "body")), *_LEETSPEAK_MAPPING)
    negated = F.array_join(F.regexp_extract_all(text, F.lit(_NEGATION), 1), " ")
    return F.concat(
        F.regexp_extract_all(
            F.regexp_replace(text, _NEGATION, " not "), F.lit(_WORD), 0
        ),
        F.regexp_extract_all(
            text, F.lit(rf"(?<![\p{{L}}\p{{N}}'])(?=({_WORD} {_WORD}))"), 1
        ),
        F.regexp_extract_all(
            F.regexp_replace(negated, _WORD, "-$0"), F.lit(f"-{_WORD}"), 0
        ),
    )


def _with_features(posts: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="phrases", outputCol="features"
    )
    return hashing_tf.transform(posts.withColumn("phrases", _extract_ngrams()))


def _with_probabilities(
    df: DataFrame,
    model: LogisticRegressionModel | None,
    output_col: str,
    default: list[float],
) -> DataFrame:
    """Add an array of class probabilities, zero-padded for classes not seen in training."""
    if model is None:
        return df.withColumn(output_col, F.lit(default))
    probabilities = F.concat(
        vector_to_array("probability"), F.lit([0.0] * len(default))
    )
    return model.transform(df).select(*df.columns, probabilities.alias(output_col))
