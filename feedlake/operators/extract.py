"""Parse raw listing pages into flat, typed rows.

Each page is parsed once and validated while its views are still a single array in one row, so an
invalid view can reject its own page without a shuffle and without affecting other pages.

The array is cast twice: to the target field types and to variants. Valid views need only the typed
cast. The variant cast shows whether a null field was missing, explicitly null or failed to cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.config import DEFAULT_SETTINGS, Settings
from feedlake.functions.json import (
    has_value_sql,
    json_keys_sql,
    json_extract_sql,
    with_parsed_json,
)
from feedlake.functions.keys import parent_prefix
from feedlake.functions.times import parse_iso_timestamp_sql
from feedlake.schemas import COMMUNITIES, ENTITIES, POSTS, Entity, Field
from feedlake.sources.workspace import broadcast_if_small

VIEW_OBJECTS = ("post", "community", "creator", "counts")

# Views missing a required object are skipped. Optional objects may be missing, but not null.
_REQUIRED_OBJECTS = {POSTS: ("post", "community"), COMMUNITIES: ("community",)}
_OPTIONAL_OBJECTS = {POSTS: ("creator", "counts"), COMMUNITIES: ("counts",)}

# String fields that stay null when missing; other strings default to ''.
_NULLABLE_TEXT = ("post.body", "post.url", "community.icon", "community.banner")

# Defaults for missing numeric and boolean fields; explicit nulls are preserved.
_MISSING_DEFAULTS = {"bigint": "0L", "boolean": "false"}


def classify_files(files: DataFrame) -> DataFrame:
    """Add `status`, `kind` and the parsed `json` to rows with an `object_key` and `content`.

    `status` is 'ignored' if the key does not end in '.json', 'unreadable' if the content is not
    valid JSON, and 'readable' otherwise. For readable files, `kind` is 'posts' or 'communities',
    depending on the top-level key (posts take precedence), or 'unknown' if neither is present.
    """
    has_json_suffix = F.col("object_key").endswith(".json")
    root_keys = json_keys_sql("''")
    return (
        with_parsed_json(files, F.when(has_json_suffix, F.col("content")))
        .withColumns(
            {
                "status": F.when(~has_json_suffix, "ignored")
                .when(F.col("is_json"), "readable")
                .otherwise("unreadable"),
                "kind": F.expr(f"""CASE WHEN NOT is_json THEN NULL
                        WHEN array_contains({root_keys}, 'posts') THEN 'posts'
                        WHEN array_contains({root_keys}, 'communities') THEN 'communities'
                        ELSE 'unknown' END"""),
            }
        )
        .drop("is_json")
    )


def choose_files(files: DataFrame) -> DataFrame:
    """Mark each folder's readable file with the smallest key 'chosen' and the others 'surplus'.

    Few folders have multiple readable files, so they are looked up without shuffling the wide rows.
    `files` is read twice and should be materialized.
    """
    multi_file_folders = (
        files.where("status = 'readable'")
        .groupBy(parent_prefix("object_key").alias("folder"))
        .agg(F.min("object_key").alias("_first"), F.max("object_key").alias("_last"))
        .where("_first != _last")
        .drop("_last")
    )
    status = F.expr("""CASE WHEN status != 'readable' THEN status
            WHEN object_key > _first THEN 'surplus' ELSE 'chosen' END""")
    return (
        files.withColumn("folder", parent_prefix("object_key"))
        .join(broadcast_if_small(multi_file_folders), "folder", "left")
        .withColumn("status", status)
        .drop("_first")
    )


def parse_pages(
    files: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Parse and validate each file, returning one row per file.

    Adds `status` and `kind` (see `classify_files`), plus:

    - `input_views`: the length of the file's view array, or 0 if it has none;
    - `posts`, `communities`: the retained views as flat rows, each with its `pos` in the array;
    - `reason`: why the file is rejected from silver, or null. The first match among 'unreadable',
      'unknown_kind', 'shape', 'value' (a field fails to cast) and 'date'.

    `content` is retained only for rejected files. Entities not in `entities` are treated as empty.
    """
    entity_filters = {
        e: f"kind = '{e.source}'" if e in entities else "false" for e in ENTITIES
    }
    validated_views = {
        f"_{entity.source}": F.when(
            F.expr(predicate), _validate_views(entity, settings)
        )
        for entity, predicate in entity_filters.items()
    }
    complete_communities = "filter(_communities, view -> view.is_complete)"
    deduplicated_names = (
        "filter(_names, (n, i) -> NOT n.name <=> get(_names, i - 1).name)"
    )
    retained_views = {
        "posts": "filter(_posts, view -> view.is_complete)",
        "communities": f"transform(sort_array({deduplicated_names}.pos), pos -> _communities[pos])",
    }
    reason_sql = f"""CASE WHEN status = 'unreadable' THEN 'unreadable'
        WHEN kind = 'unknown' THEN 'unknown_kind'
        WHEN ({" OR ".join(entity_filters.values())}) IS NOT TRUE THEN NULL
        WHEN coalesce(array_contains(_mistyped, true), true) THEN 'shape'
        ELSE elt(array_min(coalesce(posts.fault, communities.fault)), 'shape', 'value', 'date')
        END"""
    return (
        classify_files(files)
        .withColumns(validated_views)
        .selectExpr(
            "*",
            "coalesce(_posts.is_mistyped, _communities.is_mistyped) AS _mistyped",
            f"""sort_array(transform({complete_communities}, view ->
                named_struct('name', view.flat.community_name, 'pos', view.flat.pos))) AS _names""",
        )
        .withColumns(
            {source: F.expr(views_sql) for source, views_sql in retained_views.items()}
        )
        .withColumns(
            {
                "input_views": F.expr("bigint(coalesce(array_size(_mistyped), 0))"),
                "reason": F.expr(reason_sql),
                **{source: F.col(f"{source}.flat") for source in retained_views},
            }
        )
        .withColumn("content", F.expr("if(reason IS NULL, NULL, content)"))
        .drop("json", "_posts", "_communities", "_mistyped", "_names")
    )


def flatten_pages(
    pages: DataFrame, entity: Entity, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode chosen, valid pages into one row per retained view, ignoring date errors.

    `source` is set to the stream name and `object_key` is renamed to `source_file`. Other page
    columns are repeated on each row.
    """
    usable_pages = pages.where(
        f"status = 'chosen' AND kind = '{entity.source}' AND (reason IS NULL OR reason = 'date')"
    )
    rows = (
        usable_pages.withColumn("source", F.concat_ws("_", "source", "tag"))
        .withColumnRenamed("object_key", "source_file")
        .select("*", F.inline(entity.source))
        .drop("posts", "communities", "content")
    )
    return (
        rows.withColumn("instance", F.lit(settings.instance))
        if entity is COMMUNITIES
        else rows
    )


def _validate_views(entity: Entity, settings: Settings) -> Column:
    """Return each view as a struct of its `flat` row, `is_mistyped`, `is_complete` and `fault`.

    `fault` is an error code: 1 for shape, 2 for value, 3 for date. It is ignored for skipped views.
    """
    fields = [field for field in entity.fields if field.path]

    def object_path_sql(name: str) -> str:
        # Dynamic JSON paths are slow, so use them only for objects that appear to be missing.
        return f"concat('.{entity.source}[', pos, '].{name}')"

    is_mistyped = " OR ".join(
        f"view.raw.{name} IS NULL AND {has_value_sql(json_extract_sql(object_path_sql(name)))}"
        for name in _REQUIRED_OBJECTS[entity]
    )
    has_invalid_optional = " OR ".join(
        f"view.raw.{name} IS NULL AND {json_extract_sql(object_path_sql(name))} IS NOT NULL"
        for name in _OPTIONAL_OBJECTS[entity]
    )
    is_complete = "view.typed.community.name != ''"
    if entity is POSTS:
        is_complete = " AND ".join(
            f"(view.raw.{name}.id IS NOT NULL OR array_size({json_keys_sql(object_path_sql(name))}) > 0)"
            for name in _REQUIRED_OBJECTS[entity]
        )
    has_invalid_date = (
        f"{parse_iso_timestamp_sql(f'view.typed.{entity.kind}.published')} IS NULL"
    )
    values_sql = ", ".join(
        f"'{field.name}', {_field_value_sql(field)}" for field in fields
    )
    typed, raw = (
        _view_list_sql(entity, fields, as_type) for as_type in (None, "variant")
    )
    return F.expr(
        f"""transform(
            zip_with({typed}, {raw}, (t, r) -> named_struct('typed', t, 'raw', r)),
            (view, pos) -> named_struct(
                'flat', named_struct('pos', pos, {values_sql}),
                'is_mistyped', view.raw IS NULL OR {is_mistyped},
                'is_complete', {is_complete},
                'fault', CASE WHEN {has_invalid_optional} THEN 1
                    WHEN {" OR ".join(map(_cast_fails_sql, fields))} THEN 2
                    WHEN {settings.bad_files != "keep_undated"} AND {has_invalid_date} THEN 3 END))"""
    )


def _view_list_sql(entity: Entity, fields: list[Field], as_type: str | None) -> str:
    """Build SQL that extracts `fields` from each view, cast to `as_type` or their own types."""
    objects: dict[str, list[str]] = {}
    for field in fields:
        parent, key = field.path.split(".")
        objects.setdefault(parent, []).append(f"{key}:{as_type or field.type}")
    view_schema = ",".join(
        f"{parent}:struct<{','.join(keys)}>" for parent, keys in objects.items()
    )
    return json_extract_sql(f"'.{entity.source}'", f"array<struct<{view_schema}>>")


def _cast_field_sql(field: Field) -> str:
    """Build SQL that casts a field to its type, returning null on failure.

    Integer fields truncate decimal values, including those given as strings.
    """
    if field.type != "bigint":
        return f"view.typed.{field.path}"
    decimal_sql = f"try_variant_get(view.raw.{field.path}, '$', 'decimal(38,18)')"
    return f"coalesce(view.typed.{field.path}, try_cast({decimal_sql} AS bigint))"


def _cast_fails_sql(field: Field) -> str:
    value = _cast_field_sql(field)
    raw = f"view.raw.{field.path}"
    if field.type != "string":
        return f"{value} IS NULL AND {has_value_sql(raw)}"
    # Spark casts objects and arrays to JSON strings instead of failing.
    looks_nested = f"(startswith({value}, '{{') OR startswith({value}, '['))"
    return f"if({looks_nested}, schema_of_variant({raw}) != 'STRING', false)"


def _field_value_sql(field: Field) -> str:
    value = _cast_field_sql(field)
    if field.path in _NULLABLE_TEXT:
        return value
    if field.path == "community.title":
        return f"if({value} != '', {value}, view.typed.community.name)"
    if field.type == "string":
        return f"coalesce({value}, '')"
    return (
        f"if(view.raw.{field.path} IS NULL, {_MISSING_DEFAULTS[field.type]}, {value})"
    )
