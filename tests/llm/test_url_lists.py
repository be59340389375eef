"""Tests for URL blocklists and allowlists. All URLs and lists are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from earshot.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from tests.llm.corpora import make_df
from tests.support import rows

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
CAPTURES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "fetched_at": TIMESTAMP_TYPE}
)
ENTRIES_SCHEMA = pa.schema(
    {
        "list_name": pa.string(),
        "pattern": pa.string(),
        "action": pa.string(),
        "dated_at": TIMESTAMP_TYPE,
        "expires_at": TIMESTAMP_TYPE,
    }
)


def day(offset):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def brute_force(url, fetched_at, entries):
    host, *path = url.split("/")
    latest = {}
    for list_name, pattern, action, dated_at, expires_at in entries:
        domain, *prefix = pattern.split("/")
        if (
            f".{host}".endswith(f".{domain}")
            and path[: len(prefix)] == prefix
            and dated_at <= fetched_at
        ):
            candidate = (
                dated_at,
                ACTIONS.index(action),
                expires_at or day(999),
                action,
            )
            key = (domain.count("."), len(prefix), list_name, pattern)
            latest[key] = max(candidate, latest.get(key, candidate))
    active = [
        (*key[:2], action == "block", *key[2:])
        for key, (_, _, valid_to, action) in latest.items()
        if action != "remove" and fetched_at < valid_to
    ]
    blocked, list_name, pattern = max(active)[2:] if active else (False, None, None)
    return blocked, len(active), list_name, pattern


def test_classification_matches_brute_force_with_skewed_hosts(any_spark):
    rng = random.Random(4)
    hosts = ["hot.example"] * 4 + [
        "www.hot.example",
        "shot.example",
        "a.b.cold.example",
        "cold.example",
    ]

    def make_url():
        return "/".join(
            [rng.choice(hosts), *rng.choices(["x", "xy"], k=rng.choice([0, 0, 1, 2]))]
        )

    def make_entry():
        expires_at = rng.choice([None, day(rng.randrange(90))])
        return (
            rng.choice("AB"),
            make_url(),
            rng.choice(ACTIONS),
            day(rng.randrange(60)),
            expires_at,
        )

    entries = [make_entry() for _ in range(200)]
    captures = [
        (page_id, make_url(), day(rng.randrange(-2, 70))) for page_id in range(500)
    ]
    result_df = classify_captures(
        make_df(any_spark, captures, CAPTURES_SCHEMA),
        make_df(any_spark, entries, ENTRIES_SCHEMA),
    )
    result_df = result_df.select(
        "page_id", "blocked", "n_active", "list_name", "pattern"
    )
    assert rows(result_df) == [
        (page_id, *brute_force(url, fetched_at, entries))
        for page_id, url, fetched_at in captures
    ]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A", "HTTP://Site.Example./a/", "Block ", None, None),
        ("A", "site.example/a", "remove", day(3), None),
        ("A", "site.example/a", "allow", day(5), day(9)),
        ("A", "site.example/a", "block", day(5), day(7)),
        ("A", "site.example/a", "block", day(5), day(7)),
        (None, "site.example", "allow", day(1), None),
        ("A", "late.example", "block", day(2), day(2)),
        ("A", None, "block", day(1), None),
        ("A", "", "block", day(1), None),
        ("A", "site.example", None, day(1), None),
    ]
    assert rows(build_validity_intervals(make_df(spark, entries, ENTRIES_SCHEMA))) == [
        (None, "site.example", "allow", day(1), None),
        ("A", "site.example/a", "block", None, day(3)),
        ("A", "site.example/a", "block", day(5), day(7)),
    ]


def test_classifies_edge_case_captures(spark):
    entries = make_df(
        spark, [(None, "bad.example", "block", None, day(5))], ENTRIES_SCHEMA
    )
    expected = [
        (None, "bad.example", day(0), True),
        (1, "https://name:word@WWW.Bad.Example.:8080/p?q#f", day(0), True),
        (2, "https://good.example/bad.example?u=a@bad.example", day(0), False),
        (3, "http://" + "x." * 5_000 + "bad.example" + "/p" * 50_000, day(4), True),
        (4, "bad.example", day(5), False),
        (5, "bad.example", None, False),
        (6, None, day(0), False),
        (7, "", day(0), False),
        (8, "//bad.example", day(1), True),
        (8, "//bad.example", day(1), True),
    ]
    result_df = classify_captures(make_df(spark, expected, CAPTURES_SCHEMA), entries)
    assert rows(result_df.select(*CAPTURES_SCHEMA.names, "blocked", "n_active")) == [
        (*row, int(row[-1])) for row in expected
    ]


def test_handles_empty_inputs(spark):
    empty_entries = make_df(spark, [], ENTRIES_SCHEMA)
    captures = make_df(spark, [(1, "a.example", day(0))], CAPTURES_SCHEMA)
    assert rows(
        classify_captures(captures, empty_entries).select("page_id", "blocked")
    ) == [(1, False)]
    assert (
        classify_captures(make_df(spark, [], CAPTURES_SCHEMA), empty_entries).count()
        == 0
    )
