"""Cell suppression for two-way tables with totals, so that no sensitive cell can be derived from published cells.

A table is modeled as a graph: its rows and columns, including the totals, are nodes, and its cells are edges.
A suppressed cell can be derived by adding and subtracting published cells if and only if it lies on no cycle of
suppressed cells (Gusfield, "A Graph Theoretic Approach to Statistical Data Security", SIAM J. Comput. 1988).
"""

import sys
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_suppression_flag(
    cells: DataFrame,
    table_key: str,
    row_key: str,
    column_key: str,
    count_col: str,
    sensitive_col: str,
) -> DataFrame:
    """Add a `withheld` flag for sensitive cells and a minimal set of complementary cells that protect them.

    Each value of `table_key` identifies one table, whose size the caller must bound. Totals have a null `row_key` or
    `column_key`. Totals are published in preference to interior cells, and large counts to small ones, regardless of
    input order. The result is verified by linear algebra, and the job fails if a sensitive cell could be derived.
    """

    def suppress_cells(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                (count_col, "descending"),
                (row_key, "ascending"),
                (column_key, "ascending"),
            ]
        )
        labels = list(zip(table[row_key].to_pylist(), table[column_key].to_pylist()))
        node_ids = defaultdict(lambda: len(node_ids))
        edges = [
            (node_ids["row", row_label], node_ids["column", column_label])
            for row_label, column_label in labels
        ]
        sensitive = set(np.flatnonzero(table[sensitive_col].to_numpy()).tolist())
        publish_order = sorted(
            range(len(edges)), key=lambda cell: -labels[cell].count(None)
        )
        suppressed = _minimize_suppression(
            edges, sensitive, [cell for cell in publish_order if cell not in sensitive]
        )
        if sensitive & find_derivable_cells(edges, sorted(suppressed)):
            raise ValueError(
                f"a sensitive count of {table[table_key][0]} would follow from the released ones"
            )
        return table.append_column(
            "withheld", pa.array([cell in suppressed for cell in range(len(edges))])
        )

    return cells.groupBy(table_key).applyInArrow(
        suppress_cells, StructType([*cells.schema]).add("withheld", "boolean")
    )


def find_derivable_cells(
    edges: Sequence[tuple[int, int]], suppressed: Sequence[int]
) -> set[int]:
    """Return the suppressed cells determined by the row and column equations. The totals' signs do not matter."""
    nodes, endpoints = np.unique(np.array(edges)[suppressed], return_inverse=True)
    incidence_matrix = np.zeros((len(nodes), len(suppressed)))
    incidence_matrix[endpoints.reshape(-1, 2).T, np.arange(len(suppressed))] = 1
    leverages = (np.linalg.pinv(incidence_matrix, 1e-10).T * incidence_matrix).sum(
        axis=0
    )
    return {
        cell for cell, leverage in zip(suppressed, leverages) if leverage > 1 - 1e-6
    }


def _minimize_suppression(
    edges: Sequence[tuple[int, int]], sensitive: set[int], candidates: list[int]
) -> set[int]:
    """Greedily publish safe candidates in order, bisecting unsafe batches. Return the cells still suppressed."""
    suppressed = set(range(len(edges)))
    pending = [candidates]
    while pending:
        batch = pending.pop()
        if sensitive <= _find_cycle_edges(edges, suppressed.difference(batch)):
            suppressed.difference_update(batch)
        elif len(batch) > 1:
            pending += [batch[len(batch) // 2 :], batch[: len(batch) // 2]]
    return suppressed


def _find_cycle_edges(edges: Sequence[tuple[int, int]], cells: set[int]) -> set[int]:
    """Return the `cells` that lie on a cycle, as the union of the fundamental cycles of a spanning forest."""
    adjacency = defaultdict(list)
    for cell in cells:
        for node, neighbor in (edges[cell], edges[cell][::-1]):
            adjacency[node].append((neighbor, cell))
    paths, cycle_edges = {}, set()
    for root in adjacency:
        queue = [] if root in paths else [root]
        paths.setdefault(root, frozenset())
        for node in queue:
            for neighbor, cell in adjacency[node]:
                if neighbor in paths:
                    cycle_edges |= paths[node] ^ paths[neighbor] ^ {cell}
                else:
                    paths[neighbor] = paths[node] | {cell}
                    queue.append(neighbor)
    return cycle_edges
