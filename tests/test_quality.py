"""Test null defaults, business rules, layer schemas and schema validation."""

import pytest
from pyspark.sql import functions as F

from feedlake.config import Settings
from feedlake.errors import DataQualityError
from feedlake.monitoring.columns import check_required_columns
from feedlake.operators.quality import (
    apply_rules,
    fill_nulls,
    validate,
    with_rule_violations,
)
from feedlake.plans.steps import split_by_rules
from feedlake.schemas import ENTITIES
from tests.rows import make_snapshot, table, values


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.source)
def test_layer_schemas_are_consistent(entity):
    assert entity.flat.items() < entity.silver.items()
    assert entity.required_in("silver").items() < entity.silver.items()
    assert entity.silver.keys() - entity.gold.keys() == {"source", "pos"}
    assert entity.gold.keys() - entity.silver.keys() == {"sources", "fetch_date"}


def test_fill_nulls_preserves_meaningful_nulls_and_existing_values(spark):
    input_df = table(
        spark, "community_snapshots", [{}, {"title": "t", "subscribers": -1}]
    )
    with_sources_df = input_df.withColumn("sources", F.lit(None).cast("array<string>"))
    empty_row, populated_row = fill_nulls(with_sources_df).collect()
    assert (empty_row.title, empty_row.subscribers, empty_row.is_nsfw) == ("", 0, False)
    assert (empty_row.instance, empty_row.sources) == ("unknown", [])
    assert (empty_row.url, empty_row.icon, empty_row.published_date) == (
        None,
        None,
        None,
    )
    assert (populated_row.title, populated_row.subscribers) == ("t", -1)


def test_all_rule_violations_are_listed_in_order(spark):
    input_rows = [
        {"community_name": "\t\u00a0\u3000", "subscribers": -1},
        {"community_name": "\u200b", "url": " "},
    ]
    rows = with_rule_violations(
        table(spark, "community_snapshots", input_rows)
    ).collect()
    assert [row.reasons for row in rows] == [
        ["blank_name", "negative_subscribers", "no_url"],
        [],
    ]


def test_keep_text_posts_allows_null_url_for_posts_but_not_communities(spark):
    lenient_settings = Settings(keep_text_posts=True)
    rows = [make_snapshot(url=None)]
    assert apply_rules(table(spark, "post_snapshots", rows)).isEmpty()
    assert not apply_rules(
        table(spark, "post_snapshots", rows), lenient_settings
    ).isEmpty()
    assert apply_rules(
        table(spark, "community_snapshots", rows), lenient_settings
    ).isEmpty()


def test_valid_and_rejected_rows_cover_deduplicated_input(spark, tmp_path):
    posts_df = table(
        spark,
        "post_snapshots",
        2 * [make_snapshot(post_id=1), make_snapshot(post_id=2, url="")],
    )
    assert values(split_by_rules(posts_df, str(tmp_path)), "post_id", "score") == [
        (2, None)
    ]
    assert values(spark.read.parquet(str(tmp_path / "kept")), "post_id", "score") == [
        (1, 0)
    ]


def test_schema_validation_reports_all_errors(spark):
    posts_df = table(spark, "post_snapshots", []).withColumn("score", F.lit("high"))
    with pytest.raises(DataQualityError) as exc_info:
        validate(posts_df, "gold")
    assert str(exc_info.value) == (
        "gold posts: score is string, not bigint; created_date is missing; "
        "processed_at is missing; sources is missing"
    )


def test_required_columns_report_checks_types_and_counts_nulls(spark):
    input_df = table(spark, "community_snapshots", [{}, {}, {"title": "t"}])
    report_df = check_required_columns(
        input_df.withColumn("is_nsfw", F.lit(0)), "given"
    )
    actual = set(
        values(report_df.where("layer = 'gold'"), "column_name", "verdict", "null_rows")
    )
    assert actual > {
        ("is_nsfw", "wrong_type", 0),
        ("sources", "missing", None),
        ("title", "ok", 2),
    }
