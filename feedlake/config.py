"""Pipeline settings and run metadata."""

from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal
from uuid import uuid4

# Reference timestamps for the exported tables, all in UTC. Jobs on these tables default to them
# instead of the wall clock so that results are reproducible.
ARCHIVE_START = datetime(2026, 1, 12)
ARCHIVE_END = datetime(2026, 2, 9)
EXPORTED_AT = datetime(2026, 2, 14, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Per-deployment configuration options.

    Attributes:
        api_base_url: Base URL of the listing API.
        active_threshold: A community is active if its weekly active users exceed this value.
        keep_text_posts: Keep posts without a URL in silver; the URL rule drops them otherwise.
        bad_files: How to handle malformed bronze files. "quarantine" isolates them; "keep_undated"
            does too, but accepts files that only fail date validation; "fail" aborts the run.
        gold_pick: Which of the day's listings supplies a gold row's values: the "first" by tag
            precedence, or the "latest" fetched.
        bronze_by_hour: Keep one bronze document per hour and page, instead of one per day and page.
        skip_unchanged: Skip a page if its content matches its previous successful fetch from the
            same day or the day before.
    """

    api_base_url: str = "https://feed.example/api/v3"
    active_threshold: int = 10
    keep_text_posts: bool = False
    bad_files: Literal["quarantine", "keep_undated", "fail"] = "quarantine"
    gold_pick: Literal["first", "latest"] = "first"
    bronze_by_hour: bool = True
    skip_unchanged: bool = False

    def __post_init__(self) -> None:
        if self.bad_files not in ("quarantine", "keep_undated", "fail"):
            raise ValueError(f"unknown bad_files mode {self.bad_files!r}")
        if self.gold_pick not in ("first", "latest"):
            raise ValueError(f"unknown gold_pick {self.gold_pick!r}")

    @property
    def instance(self) -> str:
        """Hostname of the source site."""
        return self.api_base_url.split("://")[-1].split("/")[0]


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class Run:
    """A pipeline run: the ID written to its rows and the as-of time used to compute ages."""

    run_id: str = field(default_factory=lambda: str(uuid4()))
    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("the run time needs a time zone")

    @property
    def processed_at(self) -> str:
        """The run timestamp as an ISO 8601 string in UTC."""
        return self.as_of.astimezone(UTC).isoformat()
