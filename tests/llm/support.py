"""Helpers for building small test corpora. All texts and vectors here are synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    """Create a DataFrame from rows, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS)


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, EMBEDDINGS)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns, plus one with a dot in its name."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*names, "odd.name"))
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_invalid_vectors(dimensions: int) -> list[list | None]:
    """Return null, empty and zero vectors, plus vectors with a null, NaN or infinite component."""
    return [
        None,
        [],
        [0.0] * dimensions,
        *([bad] + [1.0] * (dimensions - 1) for bad in (None, np.nan, -np.inf)),
    ]


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component by merging sets."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
