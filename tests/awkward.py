"""Edge-case test data, sampled from small value sets to produce many ties and boundary cases.

All rows, including the malformed pages, are synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from feedlake.sources.tables import SCHEMAS, table_path
from tests.rows import MISSING, make_community_view, key, make_post_view

ONE_MICROSECOND = timedelta(microseconds=1)

# The last two names sort differently by code point than by UTF-16 code unit.
NAMES = [
    "",
    " ",
    "\t\u00a0\u3000",
    "kites",
    "Kites",
    "kites ",
    "it's",
    "\uff21",
    "\U0001d4b3",
]
TEXTS = [
    None,
    "",
    "\n",
    "Red kite, red KITE",
    "ÖL über 2026 kite",
    "a😀é" * 70,
    "x" * 200,
]
URLS = [
    None,
    "",
    " ",
    "a.png",
    "a.PNG",
    "a.png\n",
    "a.gif?x=1",
    "https://a.test",
    "https://b.test",
]
COUNTS = [None, 0, 0, 1, 3, -3, 10, 11, 5_000_000_000]
FLAGS = [None, True, False]
VALID_DATES = [
    "2026-02-14T00:59:59Z",
    "2025-12-11T00:00:00Z",
    "2025-12-11T01:59:59.999999+02:00",
    "2026-01-31T23:30:00-05:30",
    "2025-03-09T02:30:00",
]
INVALID_DATES = [None, "", "soon", "2026-02-30T00:00:00Z"]
TIMESTAMPS = [
    start + offset
    for start in (datetime(2026, 1, 19), datetime(2026, 2, 1), datetime(2026, 2, 2))
    for offset in (
        -ONE_MICROSECOND,
        0 * ONE_MICROSECOND,
        timedelta(minutes=30),
        timedelta(hours=1) + ONE_MICROSECOND,
    )
]
DELAYS = [
    timedelta(hours=hours) + micros * ONE_MICROSECOND
    for hours in (-1, 1, 24, 400)
    for micros in (0, 1)
]
TAGS = ["hot", "new", "top_day", "50% off: a=b"]
RESPONSE_BODIES = [
    None,
    "",
    "{",
    "{} x",
    "{}{}",
    "null",
    "[]",
    "7",
    '{"posts": []}',
    '{"posts": null}',
]


def add_edge_case_rows(source_dir: str, target_dir: str) -> None:
    """Copy the input tables to `target_dir`, appending edge-case rows."""
    rng = Random(7)
    rows_by_table = {
        "api_responses": _generate_responses(rng),
        "bronze_files": _files(rng),
        "post_snapshots": _snapshots(rng),
        "community_snapshots": _snapshots(rng),
        "community_ratings": _ratings(rng),
        "post_ratings": _ratings(rng),
        "community_vectors": _generate_embeddings(rng),
        "post_vectors": _generate_embeddings(rng),
        "community_categories": [
            {
                "community_name": name,
                "category": rng.choice([None, "unknown", "pets", "sky"]),
            }
            for name in _communities()
        ],
        "validation_trials": _trials(rng),
    }
    for name in SCHEMAS:
        source_table = pq.read_table(table_path(source_dir, name))
        edge_case_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            table_path(target_dir, name),
        )


def _communities() -> list[str]:
    return [*NAMES, *(f"club{i}" for i in range(70))]


def _generate_page(rng: Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(RESPONSE_BODIES)
    tolerated_overrides = {
        "community__name": [MISSING, None, *NAMES],
        "community__title": [MISSING, None, ""],
        "community__nsfw": FLAGS,
        "counts__comments": [MISSING, None, "7", 1.9, -2.5],
        "counts__subscribers": COUNTS,
        "counts": [MISSING, {}],
        "community": [MISSING, None, {}],
    }
    malformed_overrides = {
        "counts": [None, 3],
        "community": [3, []],
        "counts__comments": ["many", {}],
    }
    page = {}
    for source in rng.choice([["posts"], ["communities"], ["communities", "posts"]]):
        page[source] = []
        for _ in range(rng.randrange(6)):
            field, choices = rng.choice(
                [
                    *(
                        malformed_overrides
                        if rng.random() < 0.1
                        else tolerated_overrides
                    ).items()
                ]
            )
            override = {field: rng.choice(choices)}
            is_post = source == "posts"
            view = (
                make_post_view(rng.randrange(4), **override)
                if is_post
                else make_community_view(**override)
            )
            page[source].append(view)
    return json.dumps(page)


def _generate_responses(rng: Random) -> list[dict]:
    return [
        {
            "response_id": -i,
            "source": rng.choice(["posts", "communities"]),
            "tag": rng.choice(TAGS[1:]),
            "page": rng.choice([2, 3]),
            "run_id": rng.choice(["run a", "run/b", "c"]),
            "attempt": rng.randint(1, 3),
            "fetched_at": rng.choice(TIMESTAMPS[:8]),
            "status": rng.choice([200, 200, 200, 200, 429, 500, None]),
            "elapsed_ms": rng.randrange(4),
            "body": _generate_page(rng),
        }
        for i in range(1, 200)
    ]


def _files(rng: Random) -> list[dict]:
    files_by_key = {}
    for _ in range(150):
        source = rng.choice(["posts", "communities"])
        tag = rng.choice(TAGS[2:])
        filename = rng.choice(
            ["data.json", "Data.json", "_a.json", "b c.json", "a.JSON", "a.txt"]
        )
        hour = rng.choice([0, 23])
        object_key = key(f"{source}/{tag}", 31, hour, rng.randint(1, 9), filename)
        files_by_key[object_key] = {
            "object_key": object_key,
            "source": source,
            "tag": tag,
            "fetch_hour": datetime(2026, 1, 31, hour),
            "landed_at": datetime(2026, 2, rng.randint(9, 12), 12),
            "content": _generate_page(rng),
        }
    return list(files_by_key.values())


def _snapshots(rng: Random) -> list[dict]:
    choices_by_column = {
        "post_id": [None, 0, -1, *range(1, 25)],
        "community_name": [None, *NAMES],
        "url": URLS,
        "published_date": VALID_DATES + INVALID_DATES,
        **dict.fromkeys(
            ["title", "body", "description", "creator_name", "instance"], TEXTS
        ),
        **dict.fromkeys(
            ["score", "num_comments", "upvotes", "downvotes", "creator_id"], COUNTS
        ),
        **dict.fromkeys(["subscribers", "users_active_week"], COUNTS),
        **dict.fromkeys(["is_nsfw", "featured_community", "featured_local"], FLAGS),
    }
    rows = []
    for i in range(50):
        fetched_at = rng.choice(TIMESTAMPS)
        lineage = {
            "source_file": f"awkward/{i}",
            "tag": rng.choice(TAGS),
            "run_id": rng.choice("ab"),
            "fetched_at": fetched_at,
            "loaded_at": fetched_at + rng.choice(DELAYS),
        }
        for pos in range(rng.choice([1, 8, 16])):
            row = {
                name: rng.choice(choices) for name, choices in choices_by_column.items()
            }
            rows += [{**row, **lineage, "pos": pos}] * rng.choice([1, 1, 3])
    return rows


def _ratings(rng: Random) -> list[dict]:
    return [
        {
            "user_id": user_id,
            "community_name": rng.choice(_communities()),
            "post_id": rng.randint(-1, 30),
            "rating": rng.choice(
                [0, None] if user_id == "idle" else [1, 1, 1, -1, -1, 0, None, 2]
            ),
            "rated_at": rng.choice(TIMESTAMPS),
        }
        for user_id, num_ratings in {
            "": 20,
            "kites": 80,
            "busy": 400,
            "Busy": 200,
            "idle": 3,
        }.items()
        for _ in range(num_ratings)
    ]


def _generate_embeddings(rng: Random) -> list[dict]:
    valid_vectors = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(12)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [1.0] * 33,
        [float("inf")] * 32,
        [None, *valid_vectors[0][1:]],
    ]
    scaled_vectors = [
        [x * 2.0**exponent for x in valid_vectors[0]] for exponent in (-100, 100)
    ]
    return [
        {
            "community_name": name,
            "post_id": i,
            "embedding": rng.choice(
                3 * valid_vectors + invalid_vectors + scaled_vectors
            ),
            "embedded_at": TIMESTAMPS[0],
        }
        for i, name in enumerate(_communities())
    ]


def _trials(rng: Random) -> list[dict]:
    return [
        {
            "trial_id": -i,
            "session_id": -rng.randint(1, 25),
            "user_id": rng.choice(["busy", "kites", "stranger"]),
            "variant": rng.choice(["control", "candidate", "retired"]),
            "community_name": rng.choice([None, *NAMES]),
            "predicted": rng.choice([1, -1]),
            "like_score": rng.choice(
                [None, 0.5, 0.5, 1.0, float("nan"), float("-inf")]
            ),
            "answer": rng.choice([1, -1, 0, None]),
            "asked_at": rng.choice(TIMESTAMPS),
        }
        for i in range(1, 150)
    ]
