"""Builders for small test inputs. All pages, names and URLs are synthetic."""

import json
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake.catalog import DEFAULT_CATALOG
from feedlake.functions.vectors import DIMENSIONS
from feedlake.sources.tables import SCHEMAS, table_path
from feedlake.sources.workspace import create_local_dataframe

MONDAY = datetime(2026, 1, 12)
MISSING = object()

_id_counter = count(1)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight on `MONDAY`."""
    return MONDAY + timedelta(**offset)


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Build an input table from tuples or dicts. Columns missing from a dict are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    values = [
        [row.get(c) for c in columns] if isinstance(row, dict) else row for row in rows
    ]
    return create_local_dataframe(spark, values, SCHEMAS[name])


def write_tables(folder: Path, **table_rows: list) -> str:
    """Write all input tables from rows in the format accepted by `table`.

    Omitted tables are empty, except `feed_streams`, which uses the default streams.
    """
    table_rows.setdefault(
        "feed_streams", [stream._asdict() for stream in DEFAULT_CATALOG.streams]
    )
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in table_rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)


def day(offset: int = 0) -> date:
    """Return the date `offset` days after `MONDAY`."""
    return at(days=offset).date()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect DataFrame rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(folder: str | Path) -> set[Path]:
    """Find all Parquet files under a directory, recursively."""
    return set(Path(folder).rglob("*.parquet"))


def make_post_view(post_id: int = 1, **changes) -> dict:
    """Build a raw post view. Override an object by name or a field with `object__field`."""
    view = {
        "post": {
            "id": post_id,
            "name": f"post {post_id}",
            "url": "https://links.test/story",
            "published": "2026-01-11T00:00:00Z",
        },
        "community": {"id": 7, "name": "kites"},
        "creator": {"id": 9, "name": "ash"},
        "counts": {"score": 4, "comments": 2, "upvotes": 6, "downvotes": 2},
    }
    return _apply_overrides(view, changes)


def make_community_view(name: str = "kites", **changes) -> dict:
    """Build a raw community view, with overrides as in `make_post_view`."""
    view = {
        "community": {
            "name": name,
            "title": "All about it",
            "actor_id": "https://site.test/c/one",
            "published": "2025-01-01T00:00:00Z",
        },
        "counts": {
            "subscribers": 50,
            "posts": 3,
            "comments": 8,
            "users_active_week": 11,
        },
    }
    return _apply_overrides(view, changes)


def make_post_page(*views: int | dict | None) -> str:
    """Build a JSON page of post views, expanding post IDs into default views."""
    return json.dumps(
        {"posts": [make_post_view(v) if isinstance(v, int) else v for v in views]}
    )


def make_community_page(*views: str | dict) -> str:
    """Build a JSON page of community views, expanding names into default views."""
    communities = [
        make_community_view(view) if isinstance(view, str) else view for view in views
    ]
    return json.dumps({"communities": communities})


def key(
    stream: str = "posts/hot", day=12, hour=0, page=1, name: str = "data.json"
) -> str:
    """Build a bronze object key for a date in January 2026."""
    return f"{stream}/year=2026/month=01/day={day:02d}/hour={hour:02d}/page={page:05d}/{name}"


def documents(spark: SparkSession, contents: dict[str, str | None]) -> DataFrame:
    """Build a DataFrame of bronze files from a mapping of object key to content."""
    return create_local_dataframe(
        spark, contents.items(), "object_key string, content string"
    )


def response(body: str | None, minutes: float = 0, **changes) -> dict:
    """Build an API response row, by default for the first page of hot posts."""
    request = {
        "source": "posts",
        "tag": "hot",
        "page": 1,
        "run_id": "run",
        "attempt": 1,
    }
    result = {
        "fetched_at": at(minutes=minutes),
        "status": 200,
        "elapsed_ms": 5,
        "body": body,
    }
    return {"response_id": next(_id_counter), **request, **result, **changes}


def make_snapshot(hours: float = 0, **changes) -> dict:
    """Build a post or community snapshot row with a unique source file."""
    item = {"post_id": 1, "community_name": "kites", "url": "https://links.test/story"}
    lineage = {
        "tag": "hot",
        "source_file": f"file{next(_id_counter):06d}",
        "pos": 0,
        "run_id": "run",
    }
    timestamps = {"fetched_at": at(hours=hours), "loaded_at": at(hours=hours)}
    return {**item, **lineage, **timestamps, **changes}


def make_clustered_vectors(
    count: int, num_clusters: int, seed: int, noise: float = 0.5
) -> np.ndarray:
    """Generate unit vectors, with vector `i` near centroid `i % num_clusters`."""
    centroids = np.random.default_rng(0).normal(size=(num_clusters, DIMENSIONS))
    offsets = np.random.default_rng(seed).normal(size=(count, DIMENSIONS))
    vectors = centroids[np.arange(count) % num_clusters] + noise * offsets
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_dataframe(
    spark: SparkSession, vectors: np.ndarray, name: str
) -> DataFrame:
    """Build a DataFrame of vectors keyed by row index."""
    return create_local_dataframe(
        spark, enumerate(vectors.tolist()), f"{name} bigint, vector array<double>"
    )


def _apply_overrides(view: dict, changes: dict) -> dict:
    for path, value in changes.items():
        *parents, field = path.split("__")
        target = view[parents[0]] if parents else view
        if value is MISSING:
            target.pop(field, None)
        else:
            target[field] = value
    return view
