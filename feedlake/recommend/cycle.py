"""Weekly feedback loop: learn an exploration policy, serve recommendations and measure outcomes."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import Run
from feedlake.functions.times import truncate_to_date, timestamp_ntz_lit
from feedlake.learning.policy import learn_policy
from feedlake.ratings.current import (
    IS_LIKE_OR_DISLIKE,
    repartition_by_user,
    current_ratings,
)
from feedlake.recommend.serving import build_exploration_lists, get_exploration_slots
from feedlake.recommend.tastes import read_community_vectors
from feedlake.sources.partitioned import PartitionedTable
from feedlake.sources.tables import read_table
from feedlake.sources.workspace import checkpoint, resolve_output_folder

# Default run dates: the Mondays that follow the weeks of exported ratings.
RUN_DATES = tuple(date(2026, 1, 19) + timedelta(weeks=week) for week in range(5))

_ENTRY_COLUMNS = {
    "user_id": "string",
    "place": "int",
    "mode": "string",
    "community_name": "string",
    "pick": "string",
    "score": "double",
}
_FEEDBACK_COLUMNS = {
    "pick": "string",
    "listed": "bigint",
    "likes": "bigint",
    "dislikes": "bigint",
}


def append_blind_test_ratings(rating_log: DataFrame, trials: DataFrame) -> DataFrame:
    """Append blind-test answers about communities to the community rating log."""
    community_trials = trials.where("community_name IS NOT NULL")
    return rating_log.unionByName(
        community_trials.selectExpr(
            "user_id", "community_name", "answer AS rating", "asked_at AS rated_at"
        )
    )


class RecommendationCycle:
    """Persisted recommendation runs. Each table has one partition per `run_date`, overwritten on rerun.

    Attributes:
        places: Number of exploration slots in each user's list.
        history: Recommendations as they were served.
        report: Counts of served, liked and disliked recommendations per `pick`.
    """

    def __init__(self, spark: SparkSession, path: str):
        def build_table(name: str, columns: dict[str, str]) -> PartitionedTable:
            schema = {**columns, "run_id": "string"}
            return PartitionedTable(spark, f"{path}/{name}", schema, ["run_date"])

        self.places = build_table(
            "places", {"user_id": "string", "explore_slots": "int"}
        )
        self.history = build_table("history", _ENTRY_COLUMNS)
        self.report = build_table("report", _FEEDBACK_COLUMNS)

    def run(
        self,
        run_date: date,
        rating_log: DataFrame,
        trials: DataFrame,
        vectors: DataFrame,
    ) -> None:
        """Write the recommendations for `run_date`, using only events from before that date."""
        cutoff = timestamp_ntz_lit(datetime.combine(run_date, time.min))
        run_partitions = [(run_date.isoformat(),)]
        run_metadata = {
            "run_date": F.lit(run_date.isoformat()),
            "run_id": F.lit(Run().run_id),
        }
        prior_trials = trials.where(F.col("asked_at") < cutoff)
        prior_log = append_blind_test_ratings(
            rating_log.where(F.col("rated_at") < cutoff), prior_trials
        )
        ratings = checkpoint(
            repartition_by_user(current_ratings(prior_log, "community_name"))
        )

        exploration_slots = get_exploration_slots(learn_policy(prior_trials, ratings))
        self.places.replace(
            exploration_slots.withColumns(run_metadata), covering=run_partitions
        )
        served = self.history.read(
            values for values in self.history.below((), 1) if values < run_partitions[0]
        )
        recommendations = build_exploration_lists(
            ratings, vectors, self.places.read(run_partitions), served
        )
        self.history.replace(
            recommendations.withColumns(run_metadata), covering=run_partitions
        )

    def outcomes(self, rating_log: DataFrame) -> DataFrame:
        """Return each served recommendation with its first like or dislike on or after the run date."""
        daily_first_ratings = (
            rating_log.where(IS_LIKE_OR_DISLIKE)
            .groupBy("user_id", "community_name", truncate_to_date("rated_at"))
            .agg(F.min(F.struct("rated_at", "rating")).alias("first"))
            .groupBy("user_id", "community_name")
            .agg(F.collect_list("first").alias("firsts"))
        )
        outcome_sql = "array_min(filter(firsts, first -> first.rated_at >= date(run_date))).rating"
        entries = self.history.read().join(
            daily_first_ratings, ["user_id", "community_name"], "left"
        )
        return entries.selectExpr(
            "date(run_date) AS run_date", *_ENTRY_COLUMNS, f"{outcome_sql} AS outcome"
        )

    def write_report(self, outcomes: DataFrame) -> None:
        """Write the served, like and dislike counts per `run_date` and `pick`."""
        counts = outcomes.groupBy(F.col("run_date").cast("string"), "pick").agg(
            F.count("*").alias("listed"),
            F.expr("count_if(outcome = 1) AS likes"),
            F.expr("count_if(outcome = -1) AS dislikes"),
        )
        report = counts.withColumn("run_id", F.lit(Run().run_id))
        self.report.replace(report, covering=self.history.below((), 1))


def recommendation_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Serve weekly recommendations with exploration, and return their history with user feedback."""
    cycle = RecommendationCycle(
        spark, f"{resolve_output_folder(spark, out_dir)}/recommendation_cycle"
    )
    rating_log = read_table(spark, data_dir, "community_ratings")
    trials = read_table(spark, data_dir, "validation_trials")
    vectors = read_community_vectors(spark, data_dir)
    for run_date in sorted(run_dates):
        cycle.run(run_date, rating_log, trials, vectors)
    outcomes = checkpoint(cycle.outcomes(append_blind_test_ratings(rating_log, trials)))
    cycle.write_report(outcomes)
    return outcomes
