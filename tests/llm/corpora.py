"""Small test corpora. All texts, URLs and vectors are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from panelytics.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_rows_equal
from tests.sessions import spark_setting

TEXT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row id key node root hash shard line range rank draw copy group token prefix address "
    "count size name label_ features _salt a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate pseudo-random text with a different word sequence for each seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "von", "shi", "da"]
    words = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("extras"))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows
    for row in rows:
        assert [row[name] for name in CONFLICTING_COLUMNS] == [
            f"my {name}" for name in CONFLICTING_COLUMNS
        ]
        assert row["extras"] == {"k": 1}


def disable_broadcast_joins(spark):
    """Force operators to use their fallback paths for lookups that are too large to broadcast."""
    return spark_setting(spark, BROADCAST_LIMIT_SETTING, "0")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, path: str, table: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(nodes, edges) -> dict:
    """Find connected components using naive label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
