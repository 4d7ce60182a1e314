"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import cycle, islice

import duckdb
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "Two  Words\n",
    "Été\u00a0 İß \u2003 à\u0301 ΣΑΣ \u0085 x\x1c y",
    "中文。 🖊🖊 \x00 it's 3.14, <|endoftext|>  <|endoftext|> a\n \n  b ",
    "x" * 20_000,
]

# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row id key item order rank size length lines line position doc verdict kept score offset"
    " piece ids start rule host path content copies version words value"
).split()


def make_documents(spark, rows):
    """Build documents from texts (ids start at 0) or from tuples that start with id and text."""
    records = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, records).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "odd.`name"]}
    )


def generate_prose(
    rng: random.Random,
    num_words: int,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "ve"),
):
    """Generate synthetic text with eight words per sentence and five sentences per line."""
    sentence_seps = [*" " * 7, ". "]
    seps = islice(cycle([*sentence_seps * 4, *sentence_seps[:-1], ".\n"]), num_words)
    return (
        "".join("".join(rng.choices(syllables, k=3)) + sep for sep in seps).rstrip(
            ". \n"
        )
        + "."
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to its component id (the smallest reachable id) and its degree."""
    neighbours = {node: set() for node in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: (roots[node], len(adjacent)) for node, adjacent in neighbours.items()}


def assert_equals_sql(result, data_dir, table, sql):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(sql)
    expected_rows = [dict(zip(expected.columns, row)) for row in expected.fetchall()]
    assert_same_rows([row.asDict() for row in result.collect()], expected_rows)
