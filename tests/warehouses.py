"""A small test warehouse of edge-case rows. All IDs, titles and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from earshot.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = [
    "NA",
    "null",
    " padded ",
    " ",
    "a,b",
    '"quoted"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\n",
    "tab\tbed",
    "#hash",
    "﻿marked",
    "café",
    "café",
    "～",
    "\U0001f3b5",
    "long " * 2_000,
]

START_TIME = datetime(2026, 3, 2)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return (
        _make_export_tables(rng)
        | _make_dataset_tables(rng)
        | _make_weight_tables(rng)
        | {"file_lines": _make_file_lines()}
    )


def write(tables: dict[str, list[tuple]], warehouse_dir: Path) -> str:
    """Write every warehouse table as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), warehouse_dir / f"{name}.parquet"
        )
    return str(warehouse_dir)


def query(warehouse_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against the warehouse tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{warehouse_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _make_export_tables(rng: random.Random) -> dict[str, list[tuple]]:
    users = [f"u{n}" for n in range(28)] + ["U1", " u1", "10", "2", "～", "\U0001f3b5"]
    songs = [f"s{n}" for n in range(34)] + [
        "S1",
        "s1 ",
        "007",
        "NA",
        "～",
        "\U0001f3b5",
    ]
    counts = [0, 1, 2, 30, None]
    plays = [
        (user, song, rng.choice(counts))
        for user in users
        for song in rng.sample(songs, rng.randint(1, 9))
    ]
    plays += [(user, "hit", count) for user in users for count in (1, 2, 3)]
    plays += [("collector", song, count) for song in songs for count in (1, 2**40)]
    plays += [("second collector", song, 1) for song in songs[5:30]] + [
        ("keen", song, 1) for song in songs[::3]
    ]
    plays += [("loner", "unshared", 4), ("songless", None, 1)]
    plays += [(None, "hit", 5), (None, "userless", 1), (None, None, None)]
    plays += plays[::7]

    metadata = [
        (song, text, f"artist {n % 3}", text, n)
        for n, (song, text) in enumerate(zip(songs, EDGE_CASE_TEXTS))
    ]
    metadata += [
        ("hit", None, "artist 0", None, None),
        ("hit", "Hit", "artist 0", "Best of", 0),
        metadata[0],
        metadata[1],
    ]
    metadata += [
        ("s30", "NA", "artist 0", None, 1999),
        ("s31", "no artist", None, None, 0),
    ]
    metadata += [("unplayed", "x", "y", "z", 1)]
    metadata += [(None, "nameless", "nobody", None, 0), (None, None, None, None, None)]
    rng.shuffle(metadata)

    feed = []
    for event_id in range(150):
        sent_at = START_TIME + timedelta(hours=event_id // 2)
        played_at = rng.choice(
            [
                sent_at,
                sent_at,
                sent_at - timedelta(days=9),
                sent_at + timedelta(hours=5),
                None,
            ]
        )
        user = rng.choice(
            [*users[:12], "new user", "New user", None, *["collector"] * 6]
        )
        song = rng.choice([*songs, "new song", None, None, *["hit"] * 15])
        feed.append(
            (event_id, user, song, rng.choice([0, 1, 7, None]), played_at, sent_at)
        )
    feed += [
        (900, None, None, 1, START_TIME - timedelta(days=400), START_TIME),
        *feed[::6],
    ]
    return {
        "plays": plays,
        "songs": [(3 * n, *row) for n, row in enumerate(metadata)][::-1],
        "play_feed": feed,
    }


def _make_dataset_tables(rng: random.Random) -> dict[str, list[tuple]]:
    items = [*range(0, 135, 3), 2**40]
    histories = {user: rng.sample(items, rng.randint(1, 14)) for user in range(24)}
    histories |= {30: items, 31: items[:-2], 32: items[::2], 2**35: items[:10]}
    train = [(user, item, 1) for user, history in histories.items() for item in history]
    train += train[::9] + [(30, 3, 1)] * 120
    test = [
        (user, rng.choice(history)) for user, history in histories.items() if user > 2
    ] + [(0, 1), (1, 6), (50, 3), (51, 999)]
    negatives = {
        user: rng.choices([*items, 1, 999], k=rng.randint(1, 16))
        for user in [*range(1, 20), 30, 50, 60]
    }
    negatives[20] = list(range(1_000, 1_099))
    requests = [
        (
            request_id,
            rng.choice([None, 0, 1, 5, 5, 5, 30, 31, 50, 2**41]),
            rng.choice([None, "", " ", "mlp", " ItemCF ", "BOTH", "item cf", "mlp\t"]),
            rng.choice([None, None, -1, 0, 1, 3, 2**31 - 1]),
            rng.choice([None, -1, 0, 2, 100]),
            START_TIME + timedelta(minutes=request_id),
        )
        for request_id in range(60)
    ]
    return {
        "train_ratings": train,
        "test_ratings": test,
        "test_negatives": [
            (user, 2 * pos, item)
            for user, samples in negatives.items()
            for pos, item in enumerate(samples)
        ][::-1],
        "song_index": [(item, f"s{n}") for n, item in enumerate([*items[2:], 500])],
        "rec_requests": requests,
    }


def _make_weight_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_vector(dim: int) -> list[float]:
        return [rng.gauss(0, 0.3) for _ in range(dim)]

    shared_vector = make_vector(32)
    return {
        "user_vectors": [
            (user, make_vector(32)) for user in [*range(1, 24), 30, 31, 50, 70, 2**35]
        ],
        "song_vectors": [
            (item, shared_vector if item % 5 == 0 else make_vector(32))
            for item in [*range(6, 135, 3), 1, 700, 2**40]
        ],
        "dense_layers": [
            (
                layer,
                unit,
                make_vector(input_dim),
                rng.gauss(0, 0.1),
                "sigmoid" if num_units == 1 else "relu",
            )
            for layer, (input_dim, num_units) in enumerate(
                pairwise([64, 32, 16, 8, 1]), 1
            )
            for unit in range(num_units)
        ][::-1],
    }


def _make_file_lines() -> list[tuple]:
    full_negatives = "\t".join(map(str, range(100, 199)))
    files = {
        "plays.csv": [
            *[
                "user_id,song_id,listen_count",
                "user_id,song_id,listen_count\r",
                "",
                "\r",
                " ",
                ",,",
                '"","",""',
            ],
            *[
                "u,s,1",
                "u,s,1",
                "u,s,-7\r",
                '"a,""b""",s,"3"',
                " u , s ,4",
                "u,s,5000000000",
                f'"{"x" * 20_000}",s,1',
            ],
            *[
                "u,s",
                "u,s,1,web",
                '"open,s,1',
                'mid"dle,s,1',
                '"a"b,s,1',
                "u,s,1.0",
                "u,s, 1",
                "u,s,+1",
                "u,s,٣",
            ],
            *["u,s,1234567890123456789", "u,s,1 ", "u\u0085,s,2"],
        ],
        "train.rating": [
            *[
                "1\t2\t1",
                "001\t02\t1",
                " \t3\t4 \r",
                "5\t6\tfive\textra",
                "999999999999999999\t0",
                "7\t8\t ",
            ],
            *[
                "",
                "1",
                "1\t\t2",
                "-1\t2\t1",
                "12.0\t2\t1",
                "1 2 1",
                "1\t2 \t1",
                "user\titem",
                "1234567890123456789\t1",
            ],
        ],
        "test.rating": [
            "1\t2",
            "2\t3",
            "3\t4",
            "x\t1",
            "5\t6",
            "6\t7",
            "7\t8",
            "8\t9",
            "9\t1",
        ],
        "test.negative": [
            *[
                f"1\t{full_negatives}\t\t\r",
                f"9\t{full_negatives}",
                "3\t4\t4",
                f"4\t{full_negatives}",
                "5\t1\t\t2",
                "6",
                "7\t12.0",
            ],
            "\t".join(["8"] * 30_000),
        ],
        "notes.txt": ["1\t2\t1"],
    }
    return [
        (name, 2 * index, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
