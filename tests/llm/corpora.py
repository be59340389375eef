"""Small test corpora and helpers. All texts and addresses are synthetic."""

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket chunk copy count component_id digest fingerprint half kept length offset place row score shard "
    "sketch slot start target uses weight word _cell _range _salt"
).split()

SYLLABLES = {
    "aa": "ka lo mi nu pe ta kai mo".split(),
    "bb": "str ung ich cht ver zsch ber ö".split(),
    "cc": "eau oi qu é ment ll eux ç".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def make_edge_case_documents() -> list[tuple]:
    """Return normal rows plus edge cases: nulls in each column; empty, blank, duplicate and very long texts; a duplicate row."""
    rng = random.Random(1)
    languages = list(SYLLABLES)
    rows = [
        (
            i,
            generate_text(rng, rng.randint(20, 90), languages[i % 3]),
            languages[i % 3],
            f"s{i % 4}",
        )
        for i in range(36)
    ]
    return [
        *rows,
        (100, None, "aa", "s0"),
        (101, "", "aa", "s1"),
        (102, " \t\n\x0b\x0c\r", None, None),
        (103, "12 34 !?", "bb", "s2"),
        (104, " KA lo\x1cÉ 😀 mi\x00nu ", None, "s2"),
        (105, rows[0][1], "aa", None),
        (106, generate_text(rng, 30_000), "aa", "s3"),
        (-7, "lo", "aa", "é"),
        (2**62, rows[1][1].upper(), "bb", "s1"),
        (None, generate_text(rng, 30), "aa", "s0"),
        rows[2],
    ]


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from `rows`, adding columns whose names collide with the operators' internal columns."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).withColumns(extra_columns)


def read_stored_rows(warehouse: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(os.path.join(warehouse, f"{table_name}.parquet")).to_pylist()


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
