"""Shared sample documents, edge cases and pure-Python reference implementations for training-data operator tests."""

import os
import random
import re
import string
from collections import defaultdict
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallymill.llm.tokens import DEFAULT_TOKENIZER
from tests.support import assert_rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = [
    *"a bucket component_id count features fingerprint first label n n_removed n_words number offset others".split(),
    *"position rank record row score sequence_id shard words".split(),
    "x.y z",
]


def generate_text(seed, n_words) -> str:
    """Generate random words, varied enough that texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (-(2**63), generate_text(1, 70)),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "Two  WORDS\n"),
    (6, "ÉCOLE école İ ẞ 漢字 😀 a b c\x85d\x1ce\x00f"),
    (7, generate_text(2, 30_000)),
    (8, generate_text(3, 60)),
    (8, generate_text(3, 60)),
    (9, generate_text(3, 60)),
    (None, generate_text(4, 60)),
    (2**63 - 1, "\n" + generate_text(1, 70).replace(" ", "\t\n")),
]


def documents(spark, rows, n_partitions=3):
    schema = pa.schema({"doc_id": "int64", "text": "string"})
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=schema
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_clashing_columns(rows):
    return rows.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in rows.columns}
    )


def clean_document_rows(rows):
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def split_words(text) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def read_rows(data_dir, name, *columns) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_sql(result, sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def tokenizer_file(name=DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def tokenizer(name=DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def encode_text(text) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def find_connected_components(nodes, edges) -> dict:
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
