"""Stream catalog: the listings to fetch, their polling intervals and their precedence in gold."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.errors import UnknownStreamError
from feedlake.sources.workspace import create_local_dataframe

# The catalog is configuration that gets inlined into query plans, so its size is capped.
MAX_STREAMS = 1000


class Stream(NamedTuple):
    """One sort order (tag) of a source. A lower `gold_rank` takes precedence in gold."""

    source: str
    tag: str
    sort_order: str
    page_limit: int
    gold_rank: int
    interval_hours: int


STREAM_SCHEMA = (
    "source string, tag string, sort_order string, page_limit int, gold_rank int, "
    "interval_hours int"
)


class StreamCatalog:
    """The streams configured for a deployment.

    Streams are known at planning time, so they become literal filters that prune partitions and
    Parquet row groups without requiring a join.

    Args:
        gold_tags: Tags to merge into gold for each source, in precedence order. May be a subset
            of the fetched tags or include retired streams. Defaults to all tags by `gold_rank`.
    """

    def __init__(
        self,
        streams: Iterable[Stream],
        gold_tags: Mapping[str, Sequence[str]] | None = None,
    ):
        self._gold_tags = {
            source: list(tags) for source, tags in (gold_tags or {}).items()
        }
        if any(len(set(tags)) < len(tags) for tags in self._gold_tags.values()):
            raise ValueError("a gold tag is listed twice")
        self.streams = sorted(streams, key=lambda s: (s.source, s.gold_rank, s.tag))
        if len(self.streams) > MAX_STREAMS:
            raise ValueError(f"a catalog holds at most {MAX_STREAMS} streams")
        if len({(s.source, s.tag) for s in self.streams}) < len(self.streams):
            raise ValueError("a stream is configured twice")

    @classmethod
    def from_table(cls, streams_df: DataFrame) -> "StreamCatalog":
        """Load the catalog from a table with the columns of `Stream`."""
        return cls(
            Stream(*row)
            for row in streams_df.select(*Stream._fields).take(MAX_STREAMS + 1)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per stream."""
        return create_local_dataframe(spark, self.streams, STREAM_SCHEMA)

    def stream(self, source: str, tag: str) -> Stream:
        """Look up a stream, raising `UnknownStreamError` if it is not configured."""
        for stream in self.streams:
            if (stream.source, stream.tag) == (source, tag):
                return stream
        raise UnknownStreamError(f"stream {source}/{tag} is not configured")

    def tags(self, source: str) -> list[str]:
        """Return a source's tags in precedence order."""
        return [stream.tag for stream in self.streams if stream.source == source]

    def gold_tags(self, source: str) -> list[str]:
        """Return the tags merged into gold for a source, in precedence order."""
        return self._gold_tags.get(source, self.tags(source))

    def gold_rank(self, source: str) -> Column:
        """Return the rank of a row's `tag` within the source, or null if excluded from gold."""
        tags = F.lit(self.gold_tags(source)).cast("array<string>")
        ranks = F.lit(
            [stream.gold_rank for stream in self.streams if stream.source == source]
        )
        if source in self._gold_tags:
            ranks = F.lit(list(range(len(self._gold_tags[source]))))
        return F.try_element_at(
            F.map_from_arrays(tags, ranks.cast("array<int>")), F.col("tag")
        )

    def is_configured(self) -> Column:
        """Return a predicate for rows whose `source` and `tag` match a configured stream."""
        predicate = F.lit(False)
        for source in sorted({stream.source for stream in self.streams}):
            predicate |= (F.col("source") == source) & F.col("tag").isin(
                self.tags(source)
            )
        return predicate


# The site's listings, with their default page sizes, precedence and polling intervals.
DEFAULT_CATALOG = StreamCatalog(
    [
        Stream("posts", "hot", "Hot", 50, 0, 3),
        Stream("posts", "new", "New", 50, 1, 4),
        Stream("posts", "scaled", "Scaled", 50, 2, 3),
        Stream("posts", "active", "Active", 50, 3, 3),
        Stream("posts", "top_day", "TopDay", 50, 4, 8),
        Stream("posts", "top_week", "TopWeek", 50, 5, 12),
        Stream("posts", "top_month", "TopMonth", 50, 6, 12),
        Stream("posts", "top_year", "TopYear", 50, 7, 12),
        Stream("posts", "top_all", "TopAll", 50, 8, 12),
        Stream("posts", "most_comments", "MostComments", 50, 9, 6),
        Stream("communities", "hot", "Hot", 25, 0, 3),
        Stream("communities", "new", "New", 25, 1, 4),
        Stream("communities", "active", "Active", 25, 2, 3),
        Stream("communities", "top_day", "TopDay", 25, 3, 8),
        Stream("communities", "top_week", "TopWeek", 25, 4, 12),
        Stream("communities", "top_month", "TopMonth", 25, 5, 12),
    ]
)
