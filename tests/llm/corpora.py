"""Small synthetic corpora and pure-Python reference implementations of shared operator logic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row key kept score winner group_size digest node size slot length offset piece words "
    "sequence_id part findings _digest _found"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words, about 25% of them stop words. No two seeds share a long phrase."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices("aeioubdfglmnprsté", k=rng.randint(4, 8)))

    return [generate_word() for _ in range(length)]


def text(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


def replace_random_words(words: Sequence[str], num_edits: int, seed: int) -> list[str]:
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"x{seed}y{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


# Nulls, blank and very long texts, duplicate rows and IDs, and characters that are hard to tokenize.
EDGE_CASE_DOCS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "oNE"),
    (6, "É é\u00a0x\u2003y \U0001f600\u0085z \x00 \x1c \u0130K"),
    (7, text(1, 80)),
    (7, text(1, 80)),
    (7, text(2, 80)),
    (8, "\n" + text(1, 80).replace(" ", " \t") + " "),
    (None, text(2, 80)),
    (None, text(3, 80)),
    (9, text(4, 30_000)),
    (10, "z" * 50_000),
    (-11, "la " * 3_000),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with a source (web, books or null) and CONFLICTING_COLUMNS."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([body for _, body in rows], pa.string()),
        }
    )
    source = F.expr("CASE pmod(doc_id, 3) WHEN 0 THEN 'web' WHEN 1 THEN 'books' END")
    extra_columns = {
        "source": source,
        **{name: F.lit(name) for name in CONFLICTING_COLUMNS},
    }
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sql(query: str, docs_df: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return connection.sql(query).to_arrow_table()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def split_words(body: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", (body or "").translate(_LOWER) if lower else body or ""
    )


def build_shingles(body: str | None, size: int) -> set[tuple]:
    words = split_words(body)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def find_connected_components(
    count: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in a graph of `count` nodes."""
    components = [{node} for node in range(count)]
    for a, b in edges:
        for node in (merged := components[a] | components[b]):
            components[node] = merged
    return components
