"""DataFrame builders and pure-Python helpers for the corpus tests."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from cardlens.runtime import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key document found spans fingerprint component_id score rejected new_text match blocks _salt draw".split()


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    padded_rows = [
        (*row, *("en", "src")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_dataframe(
        spark,
        padded_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir, name):
    """Read a table from ``data_dir`` as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def reference_component_ids(ids, edges):
    """Return the smallest non-null ID in each node's connected component; ``edges`` are pairs of indices."""
    neighbours = [[] for _ in ids]
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    result = {}
    for start in range(len(ids)):
        if start not in result:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            result |= dict.fromkeys(
                visited,
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
    return [result[i] for i in range(len(ids))]


def uses_python_workers(df):
    """Return whether the DataFrame's physical plan uses Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
