"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Names that conflict with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "doc",
    "row",
    "spans",
    "score",
    "label",
    "start",
    "count",
    "kept",
    "n_hit",
    "a.b c",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words; different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgklmnprst", k=2) + rng.choices("aeiou", k=2))
        for _ in range(num_words)
    )


LONG_TEXT = "\n".join(generate_text(-line, 50) for line in range(1_000, 3_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "…",
    "\0",
    "one",
    "Ünï 漢字 🙂 é x",
    "a" * 50_000,
    LONG_TEXT,
]


def make_documents_df(spark, rows, clashing: bool = False):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, or from texts with ids assigned from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    if clashing:
        columns |= {
            name: pa.array([None, "mine"] * len(rows), pa.string())[: len(rows)]
            for name in CONFLICTING_COLUMN_NAMES
        }
    return spark.createDataFrame(pa.table(columns)).repartition(3, "doc_id")


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Return the rows of a generated table."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df, column: str, id_col: str = "doc_id") -> dict:
    """Collect one column of a DataFrame into a dictionary keyed by id."""
    table = df.toArrow()
    return dict(zip(table[id_col].to_pylist(), table[column].to_pylist()))


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
