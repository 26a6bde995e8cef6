"""Schema, completeness and data quality checks for the flattened tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import Settings
from feedlake.functions.numbers import SCORE_DECIMALS
from feedlake.functions.text import has_text
from feedlake.functions.times import truncate_to_date, parse_iso_timestamp
from feedlake.operators.picks import distinct_rows, union_all
from feedlake.operators.quality import (
    compare_schema,
    count_missing,
    infer_entity,
    with_rule_violations,
)
from feedlake.schemas import ENTITIES, POSTS, Entity
from feedlake.sources.tables import read_snapshots, table_path
from feedlake.sources.workspace import publish


def profile_nulls(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Return the null count and rate (to three decimals) for each file and column with nulls."""
    counts = count_missing(snapshots, ["source_file"], entity.flat, count_blanks=False)
    return counts.where("nulls > 0").selectExpr(
        f"'{entity.source}' AS source",
        "source_file",
        "column_name",
        "total_rows",
        "nulls AS null_count",
        "rint(1000 * nulls / total_rows) / 1000 AS null_rate",
    )


def null_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a null profile per batch and column, computed before nulls are filled."""
    profile = union_all(
        profile_nulls(read_snapshots(spark, data_dir, entity), entity)
        for entity in ENTITIES
    )
    return publish(profile, out_dir, "null_profile", ["source"])


def track_completeness(
    snapshots: DataFrame,
    entity: Entity,
    trailing_days: int = 7,
    spike_threshold: float = 0.1,
) -> DataFrame:
    """Compare each column's daily rate of null or blank values with its trailing rate."""
    with_date = snapshots.withColumn("fetch_date", truncate_to_date("fetched_at"))
    missing_count = F.col("nulls") + F.col("blanks")
    trailing_window = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date("fetch_date"))
        .rangeBetween(-trailing_days, -1)
    )
    rate_increase = F.round(
        F.col("missing_rate") - F.col("trailing_rate"), SCORE_DECIMALS
    )
    return (
        count_missing(with_date, ["fetch_date"], entity.flat)
        .select(
            F.lit(entity.source).alias("source"),
            "fetch_date",
            "column_name",
            "total_rows",
            "nulls",
            "blanks",
            (missing_count / F.col("total_rows")).alias("missing_rate"),
            (
                F.sum(missing_count).over(trailing_window)
                / F.sum("total_rows").over(trailing_window)
            ).alias("trailing_rate"),
        )
        .withColumn(
            "is_spike", F.coalesce(rate_increase > spike_threshold, F.lit(False))
        )
    )


def completeness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each column's daily completeness and flag spikes in missing values."""
    return union_all(
        track_completeness(read_snapshots(spark, data_dir, entity), entity)
        for entity in ENTITIES
    )


def score_quality(
    snapshots: DataFrame, entity: Entity, target: float = 0.95
) -> DataFrame:
    """Count failures of each check and the share of rows passing all checks, per stream and day.

    A post without a URL counts as a valid text post, although silver drops it by default.
    """
    has_key = (
        F.expr("(post_id > 0) IS TRUE")
        if entity is POSTS
        else has_text("community_name")
    )
    failure_flags = {
        "without_key": ~has_key,
        "without_date": parse_iso_timestamp("published_date").isNull(),
        "breaking_rules": F.size("reasons") > 0,
    }
    flagged = with_rule_violations(
        snapshots, Settings(keep_text_posts=True)
    ).withColumns(failure_flags)
    return (
        distinct_rows(
            flagged,
            "tag",
            truncate_to_date("fetched_at").alias("fetch_date"),
            *failure_flags,
        )
        .groupBy(F.lit(entity.source).alias("source"), "tag", "fetch_date")
        .agg(
            F.count("*").alias("total_rows"),
            *[F.count_if(flag).alias(flag) for flag in failure_flags],
            F.expr(f"avg(int(NOT ({' OR '.join(failure_flags)}))) AS quality_score"),
        )
        .withColumn("meets_target", F.col("quality_score") > target)
    )


def data_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stream's daily share of valid rows against the 95% target."""
    return union_all(
        score_quality(read_snapshots(spark, data_dir, entity), entity)
        for entity in ENTITIES
    )


def check_required_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Report the presence, type match and null count of each layer's required columns.

    This only reports; `feedlake.operators.quality.validate` runs the same check but raises.
    """
    entity = infer_entity(df.columns)
    findings = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("column_name"),
            F.lit(entity.kind).alias("kind"),
            F.lit(expected).alias("expected_type"),
            F.lit(actual).cast("string").alias("actual_type"),
            F.lit(status).alias("verdict"),
            F.expr(f"count_if({name} IS NULL)" if actual else "bigint(NULL)").alias(
                "null_rows"
            ),
        )
        for layer in ("silver", "gold")
        for name, expected, actual, status in compare_schema(
            df, entity.required_in(layer)
        )
    ]
    report = df.agg(F.array(*findings).alias("findings"))
    return report.select(F.lit(table_name).alias("table_name"), F.inline("findings"))


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both snapshot tables, as stored, against the silver and gold schema contracts."""
    table_names = [f"{entity.kind}_snapshots" for entity in ENTITIES]
    return union_all(
        check_required_columns(spark.read.parquet(table_path(data_dir, name)), name)
        for name in table_names
    )
