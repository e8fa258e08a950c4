"""Helpers for building small test corpora. All texts are synthetic and meaningless."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

Row = tuple[int | None, str | None]

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu ña é ß".split()

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key_id",
    "key_hash",
    "doc",
    "node",
    "root",
    "copies",
    "lines",
    "found",
    "a.b",
    "_lane",
)


def prose(rng: random.Random, words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int = 1) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = prose(rng, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Build rows that cover common edge cases.

    Includes null, empty, blank and very long texts; null, extreme and duplicate IDs; and
    duplicate rows.
    """
    rng = random.Random(0)
    duplicate_text = prose(rng, 60)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\n "),
        (-4, "x"),
        (
            -5,
            "日本語のテキスト 🙂🙂 İstanbul. Ünï\u00a0cödé, e\u0301.\x00end <|endoftext|> it's",
        ),
        (-6, prose(rng, 60_000)),
        (None, prose(rng, 40)),
        (None, None),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-7, prose(rng, 30)),
        (2**63 - 1, prose(rng, 20)),
        (-(2**63), prose(rng, 20)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Row], partitions: int = 3
) -> DataFrame:
    """Build a document DataFrame with extra columns that collide with internal column names."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).repartition(partitions)
    return df.select("*", *[lit("mine").alias(name) for name in COLLIDING_COLUMNS])


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count rows by ``columns``, asserting that pass-through columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(
        row.get(name, "mine") == "mine" for row in rows for name in COLLIDING_COLUMNS
    )
    return Counter(tuple(row[name] for name in columns) for row in rows)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in parent}


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def token_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))
