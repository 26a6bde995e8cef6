"""Null defaults, business rules and schema checks, applied to the columns a DataFrame has."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.config import DEFAULT_SETTINGS, Settings
from feedlake.errors import DataQualityError
from feedlake.functions.numbers import null_to_zero
from feedlake.functions.text import has_text, is_filled
from feedlake.schemas import COMMUNITIES, POSTS, Columns, Entity

# Default values for nulls. IDs, body, url, icon, banner and published_date are left null.
FILL_DEFAULTS = {
    "community_name": "",
    "title": "",
    "description": "",
    "creator_name": "",
    "created_date": "",
    "instance": "unknown",
    "subscribers": 0,
    "posts_count": 0,
    "comments_count": 0,
    "users_active_week": 0,
    "score": 0,
    "num_comments": 0,
    "upvotes": 0,
    "downvotes": 0,
    "is_nsfw": False,
    "featured_community": False,
    "featured_local": False,
}


class Rule(NamedTuple):
    """A single-column validation rule for silver rows. `passes` never evaluates to null."""

    reason: str
    metric: str
    column: str
    passes: Callable[[Column], Column]


RULES = (
    Rule("blank_name", "dropped_name", "community_name", has_text),
    Rule(
        "negative_subscribers",
        "dropped_subscribers",
        "subscribers",
        lambda n: null_to_zero(n) >= 0,
    ),
    Rule("no_url", "dropped_url", "url", is_filled),
)


class ColumnCheck(NamedTuple):
    """The schema check result for one expected column: 'ok', 'missing' or 'wrong_type'."""

    column_name: str
    expected_type: str
    actual_type: str | None
    verdict: str


def fill_nulls(df: DataFrame) -> DataFrame:
    """Replace nulls with their defaults; a null `sources` becomes an empty array."""
    columns = df.columns
    fill_exprs = {
        name: F.expr(f"coalesce({name}, {default!r})")
        for name, default in FILL_DEFAULTS.items()
        if name in columns
    }
    if "sources" in columns:
        fill_exprs["sources"] = F.expr("coalesce(sources, array())")
    return df.withColumns(fill_exprs)


def infer_entity(columns: Collection[str]) -> Entity:
    """Return `POSTS` if the columns include `post_id`, otherwise `COMMUNITIES`."""
    return POSTS if "post_id" in columns else COMMUNITIES


def get_applicable_rules(
    columns: Collection[str], settings: Settings = DEFAULT_SETTINGS
) -> list[Rule]:
    """Return the rules that apply to the given columns, in order."""
    url_is_optional = settings.keep_text_posts and infer_entity(columns) is POSTS
    return [
        rule
        for rule in RULES
        if rule.column in columns and not (rule.column == "url" and url_is_optional)
    ]


def with_rule_violations(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add a `reasons` column listing every rule the row violates, in order."""
    violations = [
        F.when(~rule.passes(F.col(rule.column)), rule.reason)
        for rule in get_applicable_rules(df.columns, settings)
    ]
    return df.withColumn(
        "reasons", F.array_compact(F.array(*violations)).cast("array<string>")
    )


def apply_rules(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Keep only the rows that pass every applicable rule."""
    for rule in get_applicable_rules(df.columns, settings):
        df = df.where(rule.passes(F.col(rule.column)))
    return df


def compare_schema(df: DataFrame, expected: Columns) -> list[ColumnCheck]:
    """Compare the schema with the expected columns, ignoring extra columns and column order."""
    actual = dict(df.dtypes)

    def check_column(name: str) -> str:
        if name not in actual:
            return "missing"
        return "ok" if actual[name] == expected[name] else "wrong_type"

    return [
        ColumnCheck(name, expected[name], actual.get(name), check_column(name))
        for name in expected
    ]


def require_columns(df: DataFrame, expected: Columns, dataset_name: str) -> DataFrame:
    """Return `df`, or raise an error listing every missing or mistyped column. Reads no data."""
    errors = [
        (
            f"{name} is missing"
            if status == "missing"
            else f"{name} is {actual_type}, not {expected_type}"
        )
        for name, expected_type, actual_type, status in compare_schema(df, expected)
        if status != "ok"
    ]
    if errors:
        raise DataQualityError(f"{dataset_name}: {'; '.join(errors)}")
    return df


def validate(
    df: DataFrame, layer: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the schema for the 'silver' or 'gold' layer, then drop rows that violate a rule."""
    entity = infer_entity(df.columns)
    validated = require_columns(
        df, entity.required_in(layer), f"{layer} {entity.source}"
    )
    return apply_rules(validated, settings)


def count_missing(
    df: DataFrame, keys: Sequence[str], columns: Columns, count_blanks: bool = True
) -> DataFrame:
    """Count `total_rows`, `nulls` and `blanks` (empty or whitespace) per group and `column_name`.

    Duplicate snapshot rows are counted once. Each row is reduced to two bitmasks before
    deduplication to avoid shuffling its text.
    """
    column_bits = {name: 1 << index for index, name in enumerate(columns)}
    null_exprs = [
        f"if({name} IS NULL, {bit}L, 0L)" for name, bit in column_bits.items()
    ]
    blank_exprs = [
        rf"if({name} NOT RLIKE r'\P{{IsWhite_Space}}', {bit}L, 0L)"
        for name, bit in column_bits.items()
        if count_blanks and columns[name] == "string"
    ]
    masks = df.selectExpr(
        *dict.fromkeys(["source_file", "pos", *keys]),
        f"{' + '.join(null_exprs)} AS _nulls",
        f"{' + '.join(['0L', *blank_exprs])} AS _blanks",
    ).distinct()
    column_counts_sql = ", ".join(
        f"""named_struct('column_name', '{name}',
            'nulls', count_if(_nulls & {bit} > 0), 'blanks', count_if(_blanks & {bit} > 0))"""
        for name, bit in column_bits.items()
    )
    return (
        masks.groupBy(*keys)
        .agg(
            F.count("*").alias("total_rows"),
            F.expr(f"array({column_counts_sql})").alias("_columns"),
        )
        .select(*keys, "total_rows", F.inline("_columns"))
    )
