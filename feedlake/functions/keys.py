"""Build and parse object keys for bronze documents.

A key is `{source}/{tag}/year=YYYY/month=MM/day=DD/hour=HH/page=NNNNN/{file name}`, relative to
the bronze root. Layouts without the page or hour partition are also supported.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PARTITION_PATTERN = r"/year=(\d{4})/month=(\d\d)/day=(\d\d)/(?:hour=(\d\d)/)?"


def object_key(by_hour: bool = True) -> Column:
    """Build a response's object key from its `source`, `tag`, `fetched_at` and `page`."""
    hour_sql = "format_string('hour=%02d/', hour(fetched_at))" if by_hour else "''"
    return F.expr(f"""format_string(
            '%s/%s/year=%04d/month=%02d/day=%02d/%spage=%05d/data.json', source, tag,
            year(fetched_at), month(fetched_at), day(fetched_at), {hour_sql}, page)""")


def key_prefix(source: str, tag: str, day: date, hour: int | None = None) -> str:
    """Return the key prefix of a stream's daily or hourly partition."""
    day_prefix = (
        f"{source}/{tag}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
    )
    return day_prefix if hour is None else f"{day_prefix}/hour={hour:02d}"


def parent_prefix(key: Column | str) -> Column:
    """Return the part of a key before its last slash."""
    return F.regexp_extract(key, r"(?s)\A(.*)/", 1)


def parse_key(key_col: str) -> dict[str, Column]:
    """Extract `source`, `tag` and `fetch_hour` from an object key column."""
    year, month, day, hour = (
        F.regexp_extract(key_col, _TIME_PARTITION_PATTERN, group).try_cast("int")
        for group in range(1, 5)
    )
    zero = F.lit(0)
    return {
        "source": F.expr(f"split_part({key_col}, '/', 1)"),
        "tag": F.expr(f"split_part({key_col}, '/', 2)"),
        "fetch_hour": F.try_make_timestamp_ntz(
            year, month, day, F.coalesce(hour, zero), zero, zero
        ),
    }
