"""Tests for flattening raw pages. The malformed pages are synthetic."""

import json

import pytest

from feedlake.functions.keys import parse_key
from feedlake.operators.clean import read_pages
from feedlake.operators.extract import flatten_pages
from feedlake.schemas import COMMUNITIES, POSTS
from tests.compare import collect_records
from tests.rows import (
    MISSING,
    make_community_page,
    make_community_view,
    documents,
    key,
    make_post_page,
    make_post_view,
)

# Case name -> (page content, expected rejection reason or None).
PAGE_CASES = {
    "empty_file": ("", "unreadable"),
    "cut_off": (make_post_page(1)[:-3], "unreadable"),
    "two_documents": (make_post_page(1) + make_post_page(2), "unreadable"),
    "closes_early": (make_post_page(1) + "]", "unreadable"),
    "other_keys": ('{"comments": []}', "unknown_kind"),
    "json_null": ("null", "unknown_kind"),
    "null_list": ('{"posts": null}', "shape"),
    "null_view": (make_post_page(1, None), "shape"),
    "number_as_post": (make_post_page(make_post_view(post=5)), "shape"),
    "null_creator": (make_post_page(make_post_view(creator=None)), "shape"),
    "shape_and_value": (
        make_post_page(make_post_view(post__id="x"), make_post_view(counts=None)),
        "shape",
    ),
    "word_as_count": (make_post_page(make_post_view(counts__score="many")), "value"),
    "object_as_title": (make_post_page(make_post_view(post__name={"a": 1})), "value"),
    "value_and_date": (
        make_post_page(
            make_post_view(post__published=""), make_post_view(post__id="x")
        ),
        "value",
    ),
    "undated": (make_post_page(1, make_post_view(post__published=MISSING)), "date"),
    "only_a_year": (make_post_page(make_post_view(post__published="2026")), "date"),
    "empty_list": (make_post_page(), None),
    "skipped_views": (
        make_post_page(
            make_post_view(post={}), make_post_view(community=None, counts=None), 3, 3
        ),
        None,
    ),
    "sparse": (
        make_post_page(
            make_post_view(post={"published": "2026-01-01"}, counts=MISSING)
        ),
        None,
    ),
    "nulls": (
        make_post_page(
            make_post_view(post__id=None, post__name=None, counts__score=None)
        ),
        None,
    ),
    "converted": (
        make_post_page(
            make_post_view(post__id="12", post__name="[x]", counts__score=-1.9)
        ),
        None,
    ),
    "repeated_key": (
        make_post_page(1).replace('"score": 4', '"score": 4, "score": 5'),
        None,
    ),
    "both_lists": (
        json.dumps(
            {"communities": [make_community_view()], "posts": [make_post_view()]}
        ),
        None,
    ),
    "names": (
        make_community_page(
            make_community_view("b", community__title=""),
            make_community_view("b", counts=None),
            "",
            " ",
            "B",
        ),
        None,
    ),
}


@pytest.fixture(scope="module")
def pages(spark):
    files = {key(f"posts/{name}"): content for name, (content, _) in PAGE_CASES.items()}
    sibling_files = {
        "0.txt": "{}",
        "a.json": "{",
        "b.json": make_post_page(1),
        "c.json": make_post_page(2),
    }
    files |= {
        key("posts/crowded", name=name): content
        for name, content in sibling_files.items()
    }
    return read_pages(documents(spark, files).withColumns(parse_key("object_key")))


@pytest.fixture(scope="module")
def rows_of(pages):
    rows = collect_records(flatten_pages(pages, POSTS)) + collect_records(
        flatten_pages(pages, COMMUNITIES)
    )

    def select_by_tag(tag, *columns):
        matching_rows = sorted(
            (row for row in rows if row["tag"] == tag), key=lambda row: row["pos"]
        )
        return [tuple(row[column] for column in columns) for row in matching_rows]

    return select_by_tag


def test_assigns_first_matching_rejection_reason(pages):
    reasons = {row.tag: row.reason for row in pages.where("tag != 'crowded'").collect()}
    assert reasons == {name: reason for name, (_, reason) in PAGE_CASES.items()}


def test_selects_smallest_readable_json_key_per_folder(pages, rows_of):
    files = pages.where("tag = 'crowded'").orderBy("object_key").collect()
    assert [file.status for file in files] == [
        "ignored",
        "unreadable",
        "chosen",
        "surplus",
    ]
    assert rows_of("crowded", "post_id") == [(1,)]


def test_skips_incomplete_views_and_preserves_positions(rows_of):
    assert rows_of("skipped_views", "pos", "post_id") == [(2, 3), (3, 3)]


def test_missing_values_get_defaults_and_null_numbers_stay_null(rows_of):
    columns = ("post_id", "title", "score", "body", "is_nsfw")
    assert rows_of("sparse", *columns) == [(0, "", 0, None, False)]
    assert rows_of("nulls", *columns) == [(None, "", None, None, False)]


def test_casts_numeric_strings_and_floats_to_integers(rows_of):
    assert rows_of("converted", "post_id", "title", "score") == [(12, "[x]", -1)]


def test_duplicate_json_keys_use_last_value(rows_of):
    assert rows_of("repeated_key", "score") == [(5,)]


def test_posts_take_precedence_when_page_has_both_lists(rows_of):
    assert rows_of("both_lists", "kind", "source") == [("posts", "posts_both_lists")]


def test_flattening_skips_date_validation(rows_of):
    assert rows_of("undated", "pos") == [(0,), (1,)]
    assert rows_of("word_as_count", "pos") == []


def test_deduplicates_communities_by_exact_name_keeping_first(rows_of):
    assert rows_of("names", "pos", "community_name", "title", "instance") == [
        (0, "b", "b", "feed.example"),
        (3, " ", "All about it", "feed.example"),
        (4, "B", "All about it", "feed.example"),
    ]
