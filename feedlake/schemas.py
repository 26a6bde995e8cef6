"""Post and community schemas for each layer, with their field paths in the raw views."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from feedlake.errors import UnknownStreamError

Columns = Mapping[str, str]


class Field(NamedTuple):
    """A flattened column. `path` is 'object.key' in a raw view, or None if no view contains it."""

    name: str
    type: str
    path: str | None


@dataclass(frozen=True, eq=False)
class Entity:
    """The schema definition for the records of one source.

    Attributes:
        source: Source name, also used for its array in a raw page and for its tables.
        kind: The singular name of a record.
        key: The column that identifies an item in gold.
        fields: The columns of a flattened view.
        enrichment: The columns derived from `fields`.
        required: The columns that consumers of silver and gold rely on.
    """

    source: str
    kind: str
    key: str
    fields: tuple[Field, ...]
    enrichment: Columns
    required: tuple[str, ...]

    @property
    def flat(self) -> Columns:
        """Column names and types of a flattened view."""
        return {field.name: field.type for field in self.fields}

    @property
    def silver(self) -> Columns:
        """Column names and types of the silver table, keyed by `source_file` and `pos`."""
        metadata = {
            "source": "string",
            "created_date": "string",
            "processed_at": "string",
        }
        lineage = {"source_file": "string", "run_id": "string", "pos": "int"}
        return {**self.flat, **metadata, **self.enrichment, **lineage}

    @property
    def gold(self) -> Columns:
        """Column names and types of the gold table, keyed by `fetch_date` and the entity key."""
        columns = {
            name: type_
            for name, type_ in self.silver.items()
            if name not in _PER_LISTING_COLUMNS
        }
        return {"fetch_date": "date", **columns, "sources": "array<string>"}

    def required_in(self, layer: str) -> Columns:
        """Return the names and types of the required columns for the 'silver' or 'gold' layer."""
        extra_columns = {"silver": (), "gold": ("sources",)}[layer]
        return {name: self.gold[name] for name in (*self.required, *extra_columns)}


_PER_LISTING_COLUMNS = ("source", "pos")

POSTS = Entity(
    source="posts",
    kind="post",
    key="post_id",
    fields=(
        Field("post_id", "bigint", "post.id"),
        Field("title", "string", "post.name"),
        Field("body", "string", "post.body"),
        Field("url", "string", "post.url"),
        Field("community_id", "bigint", "community.id"),
        Field("community_name", "string", "community.name"),
        Field("creator_id", "bigint", "creator.id"),
        Field("published_date", "string", "post.published"),
        Field("score", "bigint", "counts.score"),
        Field("num_comments", "bigint", "counts.comments"),
        Field("upvotes", "bigint", "counts.upvotes"),
        Field("downvotes", "bigint", "counts.downvotes"),
        Field("creator_name", "string", "creator.name"),
        Field("is_nsfw", "boolean", "post.nsfw"),
        Field("featured_community", "boolean", "post.featured_community"),
        Field("featured_local", "boolean", "post.featured_local"),
    ),
    enrichment={
        "engagement_ratio": "double",
        "comment_density": "double",
        "content_type": "string",
        "body_length": "bigint",
        "age_hours": "double",
    },
    required=(
        "post_id",
        "title",
        "body",
        "url",
        "community_id",
        "community_name",
        "creator_id",
        "score",
        "num_comments",
        "created_date",
        "processed_at",
    ),
)

COMMUNITIES = Entity(
    source="communities",
    kind="community",
    key="community_name",
    fields=(
        Field("community_name", "string", "community.name"),
        Field("title", "string", "community.title"),
        Field("description", "string", "community.description"),
        Field("subscribers", "bigint", "counts.subscribers"),
        Field("is_nsfw", "boolean", "community.nsfw"),
        Field("url", "string", "community.actor_id"),
        Field("published_date", "string", "community.published"),
        Field("instance", "string", None),
        Field("posts_count", "bigint", "counts.posts"),
        Field("comments_count", "bigint", "counts.comments"),
        Field("users_active_week", "bigint", "counts.users_active_week"),
        Field("icon", "string", "community.icon"),
        Field("banner", "string", "community.banner"),
    ),
    enrichment={
        "description_length": "bigint",
        "is_active_community": "boolean",
        "age_hours": "double",
    },
    required=(
        "community_name",
        "title",
        "description",
        "subscribers",
        "is_nsfw",
        "url",
        "created_date",
        "processed_at",
    ),
)

ENTITIES = (POSTS, COMMUNITIES)

# Lineage columns that a snapshot row has in addition to the flattened view.
SNAPSHOT_LINEAGE = {
    "tag": "string",
    "fetched_at": "timestamp_ntz",
    "source_file": "string",
    "pos": "int",
    "run_id": "string",
    "loaded_at": "timestamp_ntz",
}


def get_entity(source: str) -> Entity:
    """Return the entity for a source name."""
    for entity in ENTITIES:
        if entity.source == source:
            return entity
    raise UnknownStreamError(f"unknown source {source!r}")


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {type_}" for name, type_ in columns.items())
