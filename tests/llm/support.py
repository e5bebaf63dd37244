"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "key",
    "node",
    "row",
    "count",
    "words",
    "found",
    "column_0",
    "_slice",
    "a.b",
    "x y",
]

EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t \n"),
    (9004, "one"),
    (9005, "the same row twice over, word for word"),
    (9005, "the same row twice over, word for word"),
    (9006, "an id that two texts share"),
    (9006, "a different text under that id"),
    (None, "a text that has no id at all"),
    (None, None),
    (-7, "Émile ÉMILE İ ß 東京 🙂 nbsp \x00nul\r\nend"),
]

# Fragments whose boundaries require lookahead or lookbehind in a pre-tokenizer.
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x1c",
    "'",
    "s",
    "re",
]
EDGE_CASE_FRAGMENTS += ["the", "A", "é", "東", "🙂", "1", ".", ","]
EDGE_CASE_FRAGMENTS += ["<", "<|endoftext|>", "<|endof", "text|>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
).map("".join)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_names`` as columns, each set to its own name."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_names])
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def to_sorted_tuples(rows, *columns: str) -> list[tuple]:
    """Sort tuples, or the given columns of dict rows, for order-independent comparison."""
    return sorted(
        (tuple(map(row.get, columns)) if columns else row for row in rows), key=repr
    )


def make_random_text(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def spy_on(monkeypatch, module, name: str) -> list:
    """Patch a module function and return a list that records its subsequent return values."""
    results, original = [], getattr(module, name)

    def wrapper(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, wrapper)
    return results


def brute_force_components(ids: list, is_linked) -> list[tuple[int, int | None]]:
    """Return each node's degree and the minimum id in its component, by checking all pairs."""
    nodes = range(len(ids))
    adjacency = [
        {other for other in nodes if other != node and is_linked(node, other)}
        for node in nodes
    ]
    result = []
    for start in nodes:
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        non_null_ids = (ids[node] for node in visited if ids[node] is not None)
        result.append((len(adjacency[start]), min(non_null_ids, default=None)))
    return result
