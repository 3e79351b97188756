"""Helpers for building small corpora. All texts, addresses, numbers and credentials in these tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "document",
    "row",
    "count",
    "spans",
    "words",
    "found",
    "fingerprint",
    "host",
    "digest",
    "score",
    "size",
    "a.b",
]

_SYLLABLES = {
    "aa": "ka ki ku ma mi na no ra ri ta".split(),
    "bb": "sch ein ung lich keit ver ö ü tz pf".split(),
    "cc": "да не то ст ра ов ен по жи щу".split(),
}


def generate_text(seed, n_words, lang="aa") -> str:
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(spark, schema, rows, clashing=True):
    """Create a three-partition DataFrame. By default, add conflicting columns that must not affect results."""
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [
            (name, pa.int64() if dtype == "bigint" else pa.string())
            for name, dtype in fields
        ]
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES if clashing}
    )


def documents(spark, rows, clashing=True):
    """Create a documents DataFrame. Fields after doc_id and text are optional and default to null."""
    return table(spark, DOCUMENTS_SCHEMA, rows, clashing)


def run_sql(data_dir, sql) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{Path(data_dir) / name}.parquet'"
        )
    return connection.sql(sql).fetchall()
