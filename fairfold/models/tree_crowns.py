"""Distributed splitting of large nodes in trees trained on all rows. Only histograms are shuffled, never the rows.

Each pass advances the split search of :mod:`fairfold.models.tree_cuts` for all unresolved nodes of all trees. A node
usually takes two or three passes, and its children start in the next pass, independently of the other nodes.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairfold.functions.columns import named_exprs
from fairfold.models.base import TrainingSet
from fairfold.models.tree_cuts import (
    SplitEvaluator,
    ValueRange,
    Search,
    to_sortable_bits,
)
from fairfold.models.tree_nodes import (
    LEAF,
    OPEN,
    HistogramBins,
    Nodes,
    TreeParams,
    child_keys,
    class_counts,
    column_values,
    descend,
    merge,
)
from fairfold.operators.batches import Batch, list_array, to_matrix, repeated_passes
from fairfold.operators.fit_codes import FitCodes

BATCHES_PER_CHUNK = 16
# Maximum ranges per pass, which bounds the data sent to tasks and collected. The rest are deferred to later passes.
RANGES_PER_PASS = 2**17
RANGES_PER_GROUP = 64
HISTOGRAM_SCHEMA = "tree bigint, key bigint, range bigint, cell bigint, low double, high double, counts array<bigint>"

# (tree number in the tree specs, node key)
NodeId = tuple[int, int]


@dataclass(frozen=True)
class TreeSpec:
    """Specification of a tree whose nodes use distributed splitting while they have more than ``branch_rows`` rows."""

    fit_no: int
    root: int
    rules: TreeParams
    branch_rows: int

    def node(self, key: int, counts: np.ndarray) -> Nodes:
        return self.rules.unsplit(np.array([key]), counts[None])

    def is_large(self, node: Nodes) -> bool:
        return node.feature[0] == OPEN and node.counts[0, -1] > self.branch_rows


def grow_tree_tops(
    training: TrainingSet, tree_specs: Mapping[int, TreeSpec]
) -> dict[int, Nodes]:
    """Grow the top of each tree, down to leaves or to open nodes small enough for a single task."""
    zero_counts = np.zeros(training.n_classes + 1, np.int64)
    tree_tops = {
        tree_no: tree.node(tree.root, zero_counts)
        for tree_no, tree in tree_specs.items()
    }
    searches = {
        (tree_no, tree.root): Search.begin(tree.rules)
        for tree_no, tree in tree_specs.items()
    }
    with repeated_passes(training.stored) as passes:
        while searches:
            scheduled = _select_next_searches(searches)
            results, updated_nodes = _HistogramPass(
                training.codes, tree_specs, tree_tops, scheduled
            ).run(passes.rows), defaultdict(list)
            for (tree_no, key), processed in scheduled.items():
                tree, search = tree_specs[tree_no], searches.pop((tree_no, key))
                deferred = search._replace(
                    ranges=search.ranges[len(processed.ranges) :]
                )
                partial_results = results[tree_no, key] or [
                    Search(zero_counts, None, [])
                ]
                search = SplitEvaluator(tree.rules, key).combine(
                    [deferred, *partial_results]
                )
                for node, next_search in _advance_split_search(tree, key, search):
                    updated_nodes[tree_no].append(node)
                    if next_search:
                        searches[tree_no, node.key.item()] = next_search
            tree_tops |= {
                tree_no: merge([*nodes, tree_tops[tree_no]])
                for tree_no, nodes in updated_nodes.items()
            }
    return tree_tops


def _select_next_searches(searches: Mapping[NodeId, Search]) -> dict[NodeId, Search]:
    scheduled, capacity = {}, RANGES_PER_PASS
    for node_id, search in searches.items():
        if capacity:
            scheduled[node_id] = search._replace(ranges=search.ranges[:capacity])
            capacity -= len(scheduled[node_id].ranges)
    return scheduled


def _advance_split_search(
    tree: TreeSpec, key: int, search: Search
) -> Iterator[tuple[Nodes, Search | None]]:
    """Yield the updated node and, if it was split, its children, each with its pending search or ``None``."""
    node = tree.node(key, search.whole)
    if not tree.is_large(node):
        yield node, None
    elif search.ranges:
        yield node, search
    elif not (split := search.best):
        yield node._replace(feature=np.array([LEAF])), None
    else:
        yield node._replace(
            feature=np.array([split.feature]), threshold=np.array([split.threshold])
        ), None
        for child in map(
            tree.node, child_keys(node.key), (split.left, search.whole - split.left)
        ):
            yield child, (
                Search.begin(tree.rules, child.counts[0])
                if tree.is_large(child)
                else None
            )


@dataclass(frozen=True)
class _HistogramPass:
    """A single pass over the data that builds and evaluates a histogram for each range in ``searches``."""

    codes: FitCodes
    seedlings: Mapping[int, TreeSpec]
    crowns: Mapping[int, Nodes]
    searches: Mapping[NodeId, Search]

    def run(self, rows: DataFrame) -> dict[NodeId, list[Search]]:
        n_counts = next(iter(self.crowns.values())).counts.shape[1]
        sum_exprs = ", ".join(
            f"sum(counts[{position}])" for position in range(n_counts)
        )
        results_df = (
            rows.mapInArrow(self._count, HISTOGRAM_SCHEMA)
            .groupBy("tree", "key", "range", "cell")
            .agg(
                *named_exprs(
                    low="min(low)", high="max(high)", counts=f"array({sum_exprs})"
                )
            )
            .selectExpr("*", f"range div {RANGES_PER_GROUP} AS part")
            .groupBy("tree", "key", "part")
            .applyInArrow(
                lambda histograms: self._examine(histograms),
                "tree bigint, key bigint, found binary",
            )
        )
        results = defaultdict(list)
        for tree_no, key, serialized in results_df.collect():
            results[tree_no, key].append(Search.from_bytes(serialized))
        return results

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CHUNK):
            for (tree_no, key), values, labels, sample_counts in self._arrivals(
                pa.Table.from_batches(chunk)
            ):
                ranges = self.searches[tree_no, key].ranges
                n_classes = len(self.seedlings[tree_no].rules.class_weights)
                *fields, counts = map(
                    np.concatenate,
                    zip(
                        *_compute_nonempty_bins(
                            ranges, values, labels, sample_counts, n_classes
                        )
                    ),
                )
                columns = (
                    np.full(len(counts), tree_no),
                    np.full(len(counts), key),
                    *fields,
                    list_array(counts),
                )
                yield pa.record_batch(
                    list(columns),
                    [field.split()[0] for field in HISTOGRAM_SCHEMA.split(",")],
                )

    def _examine(self, histograms: pa.Table) -> pa.Table:
        histograms = histograms.sort_by([("range", "ascending"), ("cell", "ascending")])
        tree_no = histograms["tree"][0].as_py()
        key = histograms["key"][0].as_py()
        search = self.searches[tree_no, key]
        evaluator = SplitEvaluator(self.seedlings[tree_no].rules, key)
        range_ids, low, high = (
            histograms[name].to_numpy() for name in ("range", "low", "high")
        )
        counts = to_matrix(histograms["counts"]).T
        partial_results = [search._replace(ranges=[])]
        for range_id in np.unique(range_ids):
            bin_slice = slice(*np.searchsorted(range_ids, [range_id, range_id + 1]))
            bins = HistogramBins(
                range_ids[bin_slice],
                low[bin_slice],
                high[bin_slice],
                counts[:, bin_slice],
            )
            partial_results.append(
                evaluator.examine(search.ranges[range_id], bins, search.whole)
            )
        return pa.table(
            {
                "tree": [tree_no],
                "key": [key],
                "found": [evaluator.combine(partial_results).to_bytes()],
            }
        )

    def _arrivals(self, batch: Batch) -> Iterator[tuple]:
        """Yield each searched node's ID with the values, labels and sample counts of the sampled rows that reach it."""
        keys_by_tree = defaultdict(list)
        for tree_no, key in self.searches:
            keys_by_tree[tree_no].append(key)
        for fit_no, rows in self.codes.by_fit(
            batch, {self.seedlings[tree_no].fit_no for tree_no in keys_by_tree}
        ):
            values = column_values(rows)
            labels = rows["label"].to_numpy()
            row_ids = rows["row_id"].to_numpy()
            for tree_no in (
                tree_no
                for tree_no in keys_by_tree
                if self.seedlings[tree_no].fit_no == fit_no
            ):
                tree_top = self.crowns[tree_no]
                params = self.seedlings[tree_no].rules
                node_keys = tree_top.key[descend(tree_top, params.inputs, values)]
                (sample_counts,) = params.draws(tree_top.key[:1], row_ids)
                selected = np.flatnonzero(
                    (sample_counts > 0) & np.isin(node_keys, keys_by_tree[tree_no])
                )
                selected = selected[np.argsort(node_keys[selected])]
                keys, starts = np.unique(node_keys[selected], return_index=True)
                for key, indices in zip(keys.tolist(), np.split(selected, starts[1:])):
                    yield (tree_no, key), values[indices], labels[
                        indices
                    ], sample_counts[indices]


def _compute_nonempty_bins(
    ranges: list[ValueRange],
    values: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    n_classes: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per column, the range ID, bin ID, minimum, maximum and class counts of each non-empty bin."""
    for column, column_ranges in groupby(
        enumerate(ranges), lambda entry: entry[1].column
    ):
        range_ids, lows, highs, shifts = map(
            np.array,
            zip(
                *(
                    (range_id, *value_range[1:4])
                    for range_id, value_range in column_ranges
                )
            ),
        )
        range_idx = np.searchsorted(lows, values[:, column], "right") - 1
        in_range = np.flatnonzero(
            (range_idx >= 0) & ~(values[:, column] > highs[range_idx])
        )
        in_range = in_range[np.argsort(values[in_range, column])]
        sorted_values = values[in_range, column]
        sorted_range_idx = range_idx[in_range]
        bin_ids = to_sortable_bits(sorted_values) >> shifts[sorted_range_idx]
        is_first = np.ones(len(in_range), bool)
        is_first[1:] = (bin_ids[1:] != bin_ids[:-1]) | (
            sorted_range_idx[1:] != sorted_range_idx[:-1]
        )
        counts = class_counts(
            np.cumsum(is_first) - 1,
            int(is_first.sum()),
            labels[in_range],
            n_classes,
            sample_counts[in_range],
        )
        yield range_ids[sorted_range_idx[is_first]], bin_ids[is_first], sorted_values[
            is_first
        ], sorted_values[np.roll(is_first, -1)], counts.T
