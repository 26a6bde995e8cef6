"""Test loading API responses into bronze, silver and gold, including reruns and failures."""

from dataclasses import replace
from datetime import UTC
from functools import partial
from pathlib import Path

import pytest

from feedlake import __version__
from feedlake.catalog import DEFAULT_CATALOG, StreamCatalog
from feedlake.config import Run, Settings
from feedlake.definitions import load_definition
from feedlake.errors import DataQualityError, MissingInputError, UnknownStreamError
from feedlake.monitoring.fetches import filter_by_run
from feedlake.operators.merge import merge_listings
from feedlake.plans.gold import POPULARITY, build_gold, merge_snapshots
from feedlake.plans.ingest import land_responses, unchanged_response_skip
from feedlake.plans.pipeline import run_pipeline
from feedlake.plans.scheduled import clean_stream, land_stream, replay_runs
from feedlake.plans.silver import clean_bronze, load_snapshots
from feedlake.plans.subjects import CategoryLayout, category_layout
from feedlake.schemas import COMMUNITIES, POSTS
from feedlake.session import run_concurrently
from feedlake.sources.tables import table_path
from tests.compare import assert_matches_sql
from tests.rows import (
    at,
    make_community_page,
    data_files,
    documents,
    key,
    make_post_page,
    make_post_view,
    response,
    make_snapshot,
    table,
    values,
)


def run(run_id: str) -> Run:
    return Run(run_id, at(days=1).replace(tzinfo=UTC))


def test_run_populates_all_layers_and_rerun_overwrites_only_refetched_pages(
    spark, lake
):
    responses = [
        response(make_post_page(1, 2)),
        response(make_post_page(3), page=2),
        response(make_post_page(2, make_post_view(4, post__url=None)), tag="new"),
        response(make_post_page(None), tag="scaled"),
        response(make_post_page(5), tag="active", status=503),
        response(make_post_page(6), tag="unheard_of"),
        response(make_community_page("kites", "kites"), source="communities"),
    ]
    report = run_pipeline(lake, table(spark, "api_responses", responses), run("first"))

    assert report.row_counts() == {"bronze": 5, "silver": 5, "gold": 4}
    assert (report.silver.extracted, report.silver.dropped) == (6, 1)
    assert values(lake.audit("quarantine").read(), "reason", "content") == [
        ("shape", make_post_page(None))
    ]
    assert values(
        lake.audit("responses").read().where("outcome != 'success'"), "outcome"
    ) == [
        ("http_error",),
        ("unknown_stream",),
    ]
    community = lake.gold(COMMUNITIES).read().first()
    assert (community.run_id, community.is_active_community) == ("first", True)

    rerun_responses = [
        response(make_post_page(2, 7), minutes=30),
        response(make_post_page(), minutes=30, tag="new"),
    ]
    run_pipeline(lake, table(spark, "api_responses", rerun_responses), run("second"))
    assert values(lake.gold(POSTS).read(), "post_id", "sources") == [
        (post_id, ["posts_hot"]) for post_id in (2, 3, 7)
    ]
    assert values(filter_by_run(lake.silver(POSTS).read(), "first"), "post_id") == [
        (3,)
    ]


def test_older_or_failed_response_does_not_overwrite_bronze(spark, lake):
    land_responses(
        lake, table(spark, "api_responses", [response("[2]", minutes=20)]), "one"
    )
    late_responses = [response("[1]", minutes=10), response("[3", minutes=30)]
    land_responses(lake, table(spark, "api_responses", late_responses), "two")
    assert Path(lake.layers.bronze, key()).read_text() == "[2]"


def test_scheduled_run_retries_and_failed_run_leaves_silver_unchanged(spark, lake):
    responses = [
        response(None, status=None, run_id="good"),
        response(make_post_page(1), minutes=5, attempt=2, run_id="good"),
        response(make_post_page(None), minutes=30, run_id="bad"),
    ]
    responses_df = table(spark, "api_responses", responses)
    for run_id in ("good", "bad"):
        assert land_stream(lake, responses_df, "posts", "hot", run_id) == 1
        clean_stream(lake, "posts", "hot", run(run_id), at())
    assert values(lake.silver(POSTS).read(), "post_id", "run_id") == [(1, "good")]

    with pytest.raises(UnknownStreamError):
        land_stream(lake, responses_df, "posts", "cold", "good")
    with pytest.raises(MissingInputError):
        clean_stream(lake, "posts", "hot", run("late"), at(hours=5))


def test_streams_can_run_concurrently(spark, lake):
    tags = DEFAULT_CATALOG.tags("posts")[:4]
    responses_df = table(
        spark, "api_responses", [response(make_post_page(1), tag=tag) for tag in tags]
    )

    def run_stream(tag):
        land_stream(lake, responses_df, "posts", tag, "run")
        clean_stream(lake, "posts", tag, run("run"), at())

    run_concurrently(spark, *[partial(run_stream, tag) for tag in tags])
    assert values(lake.silver(POSTS).read(), "tag") == [(tag,) for tag in sorted(tags)]


def test_replay_keeps_latest_successful_run_per_page(spark, lake):
    responses = [
        response(make_post_page(1), run_id="first"),
        response(make_post_page(2), run_id="first", page=2),
        response(make_post_page(3), minutes=10, run_id="second"),
        response(make_post_page(None), minutes=20, run_id="third"),
    ]
    replay_runs(lake, table(spark, "api_responses", responses), run("replay"))
    assert values(lake.silver(POSTS).read(), "post_id", "run_id") == [
        (2, "first"),
        (3, "second"),
    ]


def test_backfill_does_not_overwrite_newer_pages(spark, lake):
    newer_responses = [
        response(make_post_page(2), minutes=30, run_id="newer"),
        response(make_post_page(None), minutes=30, run_id="newer", page=2),
        response(make_post_page(), minutes=30, run_id="newer", page=3),
    ]
    older_responses = [
        response(make_post_page(10 * n), minutes=5, run_id="older", page=n)
        for n in (1, 2, 3)
    ]
    for run_id, responses in (
        ("replay", newer_responses),
        ("backfill", older_responses),
        ("again", older_responses),
    ):
        replay_runs(lake, table(spark, "api_responses", responses), run(run_id))
    assert values(lake.silver(POSTS).read(), "post_id", "run_id") == [
        (2, "newer"),
        (20, "older"),
    ]
    assert values(lake.audit("quarantine").read(), "object_key") == [(key(page=2),)]


def test_stream_can_be_ingested_but_excluded_from_gold(spark, lake):
    catalog = StreamCatalog(
        DEFAULT_CATALOG.streams, gold_tags={"posts": ["scaled", "hot"]}
    )
    lake = replace(lake, catalog=catalog)
    responses = [
        response(make_post_page(1), tag=tag) for tag in ("hot", "new", "scaled")
    ]
    run_pipeline(lake, table(spark, "api_responses", responses), run("only"))
    assert lake.silver(POSTS).read().count() == 3
    assert values(lake.gold(POSTS).read(), "source_file", "sources") == [
        (key("posts/scaled"), ["posts_scaled", "posts_hot"])
    ]
    for lake_table in (
        lake.silver(POSTS),
        lake.gold(POSTS),
        lake.audit("quality_metrics"),
    ):
        assert set(values(lake_table.read(), "pipeline_version")) == {(__version__,)}


def test_category_partitions_support_arbitrary_names_and_reassignment(spark, lake):
    edge_case_names = [
        "Pets",
        "pets",
        "a/b=%c",
        "__HIVE_DEFAULT_PARTITION__",
        "é😀" * 200,
        " \t",
        None,
    ]
    posts = [
        make_snapshot(24 * n, post_id=c, community_name=f"c{c}")
        for c in range(8)
        for n in (0, 1)
    ]
    merge_snapshots(lake, POSTS, table(spark, "post_snapshots", posts), run("gold"))
    layout = CategoryLayout(lake, POSTS)

    layout.publish(
        table(
            spark,
            "community_categories",
            [(f"c{n}", c) for n, c in enumerate(edge_case_names)],
        )
    )
    for post_id, category in enumerate(edge_case_names[:5]):
        partition_df = layout.read(category, [at().date()])
        assert values(partition_df, "post_id", "category") == [(post_id, category)]
        assert len(partition_df.inputFiles()) == 1
    assert layout.read("unknown").count() == 6

    layout.publish(table(spark, "community_categories", [("c7", "pets")]))
    assert set(values(layout.describe(), "category", "row_count", "data_files")) == {
        ("pets", 1, 1),
        ("unknown", 7, 1),
    }


def test_category_layout_contains_each_gold_row_exactly_once(spark, awkward_tables):
    gold_queries = [
        f"""SELECT '{entity.source}' AS source, fetch_date, community_name, sources,
            {popularity} AS popularity FROM ({load_definition(f"gold_{entity.source}")})"""
        for entity, popularity in POPULARITY.items()
    ]
    expected_sql = f"""
        SELECT source, coalesce(category, 'unknown') AS category, fetch_date, count(*) AS row_count,
            count(DISTINCT community_name) AS communities, sum(len(sources))::BIGINT AS sightings,
            sum(popularity)::BIGINT AS popularity_sum, 1 AS data_files
        FROM ({" UNION ALL ".join(gold_queries)}) LEFT JOIN community_categories USING (community_name)
        GROUP BY ALL"""
    assert_matches_sql(
        category_layout(spark, awkward_tables), expected_sql, awkward_tables
    )


def test_ingestion_skips_unchanged_content(spark, tmp_path):
    responses = [response(body, minutes=60 * hour) for hour, body in enumerate("1121")]
    table(spark, "api_responses", responses).write.parquet(
        table_path(str(tmp_path), "api_responses")
    )
    unchanged_response_skip(spark, str(tmp_path), str(tmp_path))
    landed = [(tmp_path / "bronze" / key(hour=hour)).exists() for hour in range(4)]
    assert landed == [True, False, True, True]


def test_skip_unchanged_applies_across_runs(spark, lake):
    lake = replace(lake, settings=Settings(skip_unchanged=True))
    first_batch = [response(make_post_page(1), minutes=23 * 60)]
    second_batch = [
        response(make_post_page(post_id), 60 * hour)
        for hour, post_id in enumerate((1, 2, 2, 1), 24)
    ]
    for run_id, responses in (
        ("first", first_batch),
        ("second", second_batch),
        ("second", second_batch),
    ):
        land_responses(lake, table(spark, "api_responses", responses), run_id)
    assert values(lake.bronze.keys()) == [
        (key(hour=23),),
        (key(day=13, hour=1),),
        (key(day=13, hour=3),),
    ]
    assert lake.audit("responses").read().where("outcome = 'unchanged'").count() == 2


def test_cleans_bronze_files_without_page_or_hour_partitions(spark, lake):
    day_prefix = "posts/hot/year=2026/month=01/day=12"
    pages = {
        f"{day_prefix}/hour=09/data.json": make_post_page(1),
        f"{day_prefix}/data.json": make_post_page(2),
    }
    lake.bronze.put(documents(spark, pages))
    clean_bronze(lake, run("import"))
    assert values(lake.silver(POSTS).read(), "post_id", "hour") == [
        (1, "09"),
        (2, "00"),
    ]


def test_bad_files_setting_controls_invalid_date_handling(spark, lake):
    lake.bronze.put(
        documents(
            spark, {key(): make_post_page(make_post_view(post__published="soon"))}
        )
    )
    with pytest.raises(DataQualityError, match="date"):
        clean_bronze(replace(lake, settings=Settings(bad_files="fail")), run("strict"))
    assert not lake.silver(POSTS).exists()

    clean_bronze(
        replace(lake, settings=Settings(bad_files="keep_undated")), run("lenient")
    )
    assert values(lake.silver(POSTS).read(), "created_date", "age_hours") == [
        ("", None)
    ]


def test_rebuilding_one_day_leaves_other_partitions_unchanged(spark, lake):
    snapshots_df = table(
        spark,
        "post_snapshots",
        [make_snapshot(0), make_snapshot(24), make_snapshot(25, tag="new")],
    )
    for _ in range(2):
        monday, tuesday = sorted(load_snapshots(lake, POSTS, snapshots_df, run("load")))
    build_gold(lake, "posts", run("all"))
    monday_files = {
        path for path in data_files(lake.layers.gold) if "day=12" in path.parts
    }

    report = build_gold(lake, "posts", run("again"), [tuesday])
    assert report.tags_found == {tuesday: {"hot": 1, "new": 1}}
    assert report.tags_missing[tuesday] == DEFAULT_CATALOG.tags("posts")[2:]
    assert monday_files and monday_files < data_files(lake.layers.gold)

    with pytest.raises(MissingInputError, match="2026-01-20"):
        build_gold(lake, "posts", run("refused"), [monday, at(days=8).date()])
    assert values(lake.gold(POSTS).read(), "fetch_date", "run_id") == [
        (monday, "all"),
        (tuesday, "again"),
    ]


@pytest.mark.parametrize(("pick", "body"), [("first", None), ("latest", "late")])
def test_merge_takes_values_from_one_listing_and_records_all_sources(spark, pick, body):
    listings = [
        make_snapshot(9, post_id=None, tag="new", body="late"),
        make_snapshot(0, post_id=None, tag="new", body="early"),
        make_snapshot(3, post_id=None, tag="hot", body=None),
        make_snapshot(12, post_id=None, tag="unheard_of"),
    ]
    listings_df = table(spark, "post_snapshots", listings)
    merged_df = merge_listings(listings_df, POSTS, DEFAULT_CATALOG, ["body"], pick)
    assert values(merged_df, "body", "sources") == [
        (body, ["posts_hot", "posts_new", "posts_new"])
    ]
