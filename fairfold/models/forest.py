"""Gini decision trees and random forests whose nodes are stored in a DataFrame.

There are two training strategies, selected by ``max_samples`` rather than by the size of the data:

- With a limit, the rows are hashed into pools of that size and each tree is trained on one pool in a single task. The
  rows are shuffled once for all trees, and the size of the forest is bounded too.
- Without a limit, each tree is trained on all rows, as in PLANET (Panda et al., 2009). Its large nodes, the *tree top*,
  are split using shuffled counts. The rows under each smaller node are then shuffled to one task, which grows that
  *subtree*.

Both strategies choose the best split over all thresholds. For prediction, forests within a size limit are broadcast;
for larger ones, rows are routed through the tree tops and co-located with their subtrees.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal, named_exprs, quoted
from fairfold.functions.vectors import argmax
from fairfold.models.base import TrainingSet
from fairfold.models.forest_growth import (
    CROWN,
    ROOT,
    TreeGroup,
    TreeGroupBatch,
    grow_forests,
    read_nodes,
)
from fairfold.models.tree_bitmaps import find_leaves, get_tree_group_size
from fairfold.models.tree_nodes import (
    NODE_BITS,
    NODE_MASK,
    OPEN,
    InputMapping,
    Nodes,
    TreeParams,
    column_values,
    descend,
    merge,
)
from fairfold.operators.batches import (
    Batch,
    extend_schema,
    list_array,
    coalesce_batches,
    split_by_column,
    spread,
    append_columns,
)
from fairfold.operators.encoding import ENCODED_COLUMNS
from fairfold.operators.lookup import create_local_df
from fairfold.operators.tiles import meet
from fairfold.sources.results import Run
from fairfold.sources.scratch import materialize

MAX_DEPTH = 30
MAX_SAMPLES = 50_000
MAX_BROADCAST_NODES = 2**21
VOTE_FIELDS = "_forest_no int, _votes array<bigint>"
# Leaf probabilities are summed as fixed-point integers at this scale, so the sum does not depend on task order.
VOTE_SCALE = 2**40
# Bytes of input rows that a task buffers before scoring them.
SCORED_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Forest:
    """Configuration for a random forest, which averages the class probabilities of bootstrapped trees.

    Each split considers the square root, or the given fraction, of the features. ``inputs`` restricts the trees to the
    given positions of the encoded row. ``max_samples`` limits the labelled rows per tree; the limit is approximate
    because rows are assigned by hash. Different trees get different rows, so the forest sees up to ``n_trees`` times as
    many. With ``None``, every tree is trained on all rows, at the cost of one shuffled copy of the data per tree.
    """

    n_trees: int = 300
    max_depth: int = MAX_DEPTH
    min_leaf: int = 1
    max_features: str | float = "sqrt"
    bootstrap: bool = True
    balanced: bool = False
    inputs: tuple[int, ...] | None = None
    max_samples: int | None = MAX_SAMPLES

    def __post_init__(self) -> None:
        if min(self.n_trees, self.min_leaf) < 1 or not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"a forest needs a tree, a row per leaf and a depth from 1 to {MAX_DEPTH}"
            )
        if self.max_features != "sqrt" and not 0 < self.max_features <= 1:
            raise ValueError("max_features must be 'sqrt' or a share in (0, 1]")
        if self.max_samples is not None and self.max_samples < 1:
            raise ValueError("max_samples must be positive or None")

    @classmethod
    def single_tree(
        cls, max_depth: int = MAX_DEPTH, inputs: tuple[int, ...] | None = None
    ) -> "Forest":
        """Configure a single greedy decision tree that uses all rows and considers every feature."""
        return cls(
            n_trees=1,
            max_depth=max_depth,
            max_features=1.0,
            bootstrap=False,
            inputs=inputs,
            max_samples=None,
        )

    @classmethod
    def fit_all(
        cls, configs: Mapping[str, "Forest"], training: TrainingSet
    ) -> "ForestModels":
        """Fit all candidates. Those differing only in depth share trees, as a shallow tree is a truncated deep one."""
        depths_by_config: dict[Forest, dict[str, int]] = {}
        for name, config in configs.items():
            depths_by_config.setdefault(replace(config, max_depth=MAX_DEPTH), {})[
                name
            ] = config.max_depth

        inputs, forests = {}, {}
        for fit_no, level_counts in sorted(training.level_counts.items()):
            inputs[fit_no] = InputMapping(
                training.widths[fit_no] - sum(level_counts), list(level_counts)
            )
            for forest_no, (config, depths) in enumerate(depths_by_config.items()):
                params = replace(config, max_depth=max(depths.values()))._rules(
                    training, fit_no, inputs[fit_no]
                )
                forest = TreeGroup(
                    fit_no,
                    forest_no,
                    0,
                    config.n_trees,
                    tuple(params.class_weights),
                    config.max_samples,
                )
                forests[forest] = params
        return ForestModels(
            list(depths_by_config.values()), inputs, *grow_forests(training, forests)
        )

    def _rules(
        self, training: TrainingSet, fit_no: int, inputs: InputMapping
    ) -> TreeParams:
        features = (
            np.arange(training.widths[fit_no])
            if self.inputs is None
            else np.array(self.inputs)
        )
        n_per_split = (
            math.sqrt(len(features))
            if self.max_features == "sqrt"
            else self.max_features * len(features)
        )
        return TreeParams(
            inputs=inputs,
            usable=features,
            n_tried=max(1, int(n_per_split)),
            class_weights=training.class_weights(fit_no, self.balanced),
            min_leaf=self.min_leaf,
            max_depth=self.max_depth,
            bootstrap=self.bootstrap,
            seed=training.seed,
        )


@dataclass(frozen=True)
class ForestModels:
    """Fitted forests.

    ``readings`` holds, per forest, the depth at which each candidate truncates it. ``groves`` lists the tree groups,
    ``waves`` lists the group numbers in each batch, and ``branches`` is the subtree table.
    """

    readings: Sequence[Mapping[str, int]]
    inputs: Mapping[int, InputMapping]
    groves: Sequence[TreeGroup]
    waves: Sequence[Sequence[int]]
    branches: DataFrame

    @property
    def n_classes(self) -> int:
        return len(self.groves[0].class_weights)

    def predict(self, encoded: DataFrame) -> DataFrame:
        passthrough_cols = [
            quoted(name) for name in encoded.columns if name not in ENCODED_COLUMNS
        ]
        sum_exprs = [
            f"sum(get(_votes, {position}))"
            for position in range(self.n_classes * max(map(len, self.readings)))
        ]

        def sum_votes(votes: DataFrame) -> DataFrame:
            return votes.groupBy(*passthrough_cols, "_forest_no").agg(
                *named_exprs(_votes=f"array({', '.join(sum_exprs)})")
            )

        if (
            self.branches.selectExpr("sum(size(feature))").first()[0] or 0
        ) <= MAX_BROADCAST_NODES:
            votes = self._votes_in_place(encoded)
        else:
            materialized = materialize(encoded)
            batch_votes = (
                materialize(sum_votes(self._votes_at_branches(materialized, group_nos)))
                for group_nos in self.waves
            )
            votes = sum_votes(reduce(DataFrame.union, batch_votes))

        model_names = F.get(
            nested_literal(
                [list(depths) for depths in self.readings], "array<array<string>>"
            ),
            "_forest_no",
        )
        class_votes = [
            f"_votes[_reading * {self.n_classes} + {label}]"
            for label in range(self.n_classes)
        ]
        probabilities = [
            f"coalesce(try_divide({vote}, _all_votes), 1 / {self.n_classes})"
            for vote in class_votes
        ]
        return (
            votes.select("*", F.posexplode(model_names).alias("_reading", "model_name"))
            .withColumn("_all_votes", F.expr(" + ".join(class_votes)))
            .selectExpr(
                *passthrough_cols,
                "model_name",
                f"array({', '.join(probabilities)}) AS probabilities",
            )
        )

    def nodes(self, name: str, fit_no: int = 0) -> DataFrame:
        """Return one row per node of a candidate's trees. A sample goes left if its value is at most ``threshold``.

        ``feature`` (the feature index) and ``threshold`` are null at leaves. ``class_rows`` counts the resampled
        training rows that reach the node, ``gini`` is their impurity and ``label`` their majority class.
        """
        group_nos = self._grove_numbers(name, fit_no)
        depth = self.readings[self.groves[group_nos[0]].forest_no][name]
        threshold = F.expr(
            f"if(feature < {self.inputs[fit_no].n_numeric}, threshold, 0)"
        )
        class_counts = {
            f"class_{label}": f"counts[{label}]" for label in range(self.n_classes)
        }
        is_split = F.expr(f"feature >= 0 AND node_no < {1 << depth}")
        return (
            self.branches.filter(F.col("grove_no").isin(group_nos))
            .select("*", *named_exprs(**class_counts))
            .selectExpr(
                "tree_no",
                f"inline(arrays_zip(node_no, feature, threshold, {', '.join(class_counts)}))",
            )
            .filter(f"feature != {OPEN} AND node_no < {2 << depth}")
            .select(
                "tree_no",
                "node_no",
                F.when(is_split, F.col("feature")).alias("feature"),
                F.when(is_split, threshold).alias("threshold"),
                *named_exprs(
                    node_depth="length(bin(node_no)) - 1",
                    class_rows=f"array({', '.join(class_counts)})",
                    n_rows=" + ".join(class_counts),
                    gini=" - ".join(
                        ["1", *(f"pow({name} / n_rows, 2)" for name in class_counts)]
                    ),
                    label=argmax("class_rows"),
                ),
            )
        )

    def importances(self, name: str, fit_no: int = 0) -> DataFrame:
        """Return each feature's normalized impurity decrease, averaged over the trees that have splits."""
        class_weights = self.groves[self._grove_numbers(name, fit_no)[0]].class_weights
        weighted_counts = [
            f"class_rows[{label}] * double({weight})"
            for label, weight in enumerate(class_weights)
        ]
        node_weight = " + ".join(weighted_counts)
        sum_of_squares = " + ".join(f"pow({count}, 2)" for count in weighted_counts)
        # Each node's impurity is added to the gain of its own split and subtracted from its parent's.
        gain_terms = (
            "stack(2, node_no, feature, impurity, node_no div 2, NULL, -impurity)"
        )
        gains = (
            self.nodes(name, fit_no)
            .withColumn(
                "impurity",
                F.expr(f"{node_weight} - ({sum_of_squares}) / ({node_weight})"),
            )
            .selectExpr("tree_no", f"{gain_terms} AS (node_no, feature, gain)")
            .groupBy("tree_no", "node_no")
            .agg(*named_exprs(feature="max(feature)", gain="greatest(sum(gain), 0)"))
            .filter("feature IS NOT NULL")
            .groupBy("tree_no", "feature")
            .agg(*named_exprs(gain="sum(gain)"))
        )
        normalized_gain = F.try_divide(
            "gain", F.sum("gain").over(Window.partitionBy("tree_no"))
        ).alias("share")
        gain_by_feature = dict(
            gains.select("feature", normalized_gain)
            .dropna()
            .groupBy("feature")
            .sum("share")
            .collect()
        )
        total = math.fsum(gain_by_feature.values()) or 1.0
        importances = [
            gain_by_feature.get(feature, 0.0) / total
            for feature in range(len(self.inputs[fit_no].column))
        ]
        ranked = sorted(enumerate(importances), key=lambda entry: -entry[1])
        records = [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
        return create_local_df(
            self.branches.sparkSession,
            records,
            "feature int, importance double, place int",
        )

    def save(self, run: Run) -> None:
        layout = {
            "readings": [list(depths.items()) for depths in self.readings],
            "inputs": [
                [fit_no, mapping.n_numeric, mapping.level_counts]
                for fit_no, mapping in self.inputs.items()
            ],
            "groves": [asdict(group) for group in self.groves],
            "waves": self.waves,
        }
        run.write_json("layout.json", layout)
        run.write("branches", self.branches)

    @classmethod
    def load(cls, run: Run) -> "ForestModels":
        layout = run.read_json("layout.json")
        return cls(
            [dict(depths) for depths in layout["readings"]],
            {
                fit_no: InputMapping(n_numeric, level_counts)
                for fit_no, n_numeric, level_counts in layout["inputs"]
            },
            [TreeGroup(**group) for group in layout["groves"]],
            layout["waves"],
            run.read("branches"),
        )

    def _grove_numbers(self, name: str, fit_no: int) -> list[int]:
        forest_no = next(
            index for index, depths in enumerate(self.readings) if name in depths
        )
        return [
            group_no
            for group_no, group in enumerate(self.groves)
            if (group.fit_no, group.forest_no) == (fit_no, forest_no)
        ]

    def _votes_in_place(self, encoded: DataFrame) -> DataFrame:
        """Broadcast the trees and sum their leaf probabilities per row and forest, at each candidate's depth."""
        subtrees = self.branches.toArrow()
        groups = self.groves
        inputs = self.inputs
        depths_by_forest = self.readings
        parts = {(group.fit_no, group.forest_no): {} for group in groups}
        for group_no, nodes in zip(
            subtrees["grove_no"].to_pylist(), read_nodes(subtrees)
        ):
            by_tree = parts[groups[group_no].fit_no, groups[group_no].forest_no]
            by_tree.setdefault(nodes.key[0] >> NODE_BITS, []).append(nodes)
        trees = {
            forest: CompressedTrees(list(map(_assemble_tree, by_tree.values())))
            for forest, by_tree in parts.items()
        }

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            coalesced = coalesce_batches(batches, SCORED_BYTES)
            for fit_no, rows in (
                item for batch in coalesced for item in split_by_column(batch, "fit_no")
            ):
                values = column_values(rows)
                for group in groups:
                    if group.fit_no == fit_no and group.first_tree == 0:
                        tree_leaves = trees[fit_no, group.forest_no].leaves(
                            inputs[fit_no], values
                        )
                        yield _with_votes(
                            rows, tree_leaves, group, depths_by_forest[group.forest_no]
                        )

        return spread(encoded).mapInArrow(
            score_batches, extend_schema(encoded, VOTE_FIELDS, ENCODED_COLUMNS)
        )

    def _votes_at_branches(
        self, encoded: DataFrame, numbers: Sequence[int]
    ) -> DataFrame:
        """Like :meth:`_votes_in_place`, but per tree group of one batch, shuffling the rows to their subtrees."""
        subtrees = self.branches.filter(F.col("grove_no").isin(list(numbers)))
        tree_top_table = subtrees.filter(f"branch = {CROWN}").toArrow()
        tree_tops = dict(
            zip(tree_top_table["grove_no"].to_pylist(), read_nodes(tree_top_table))
        )
        group_batch = TreeGroupBatch(
            {group_no: self.groves[group_no] for group_no in numbers},
            self.inputs,
            tree_tops,
        )
        depths_by_forest = self.readings
        chunk_bytes = SCORED_BYTES

        def score_subtree(
            subtree_key: int, rows: pa.Table, subtree_table: pa.Table
        ) -> pa.Table:
            group_no, branch = divmod(subtree_key, 1 << NODE_BITS)
            group = group_batch.groves[group_no]
            scored_chunks = []
            trees = list(
                _with_ancestors(
                    read_nodes(subtree_table), tree_tops.get(group_no), branch
                )
            )
            chunk_size = math.ceil(len(rows) * chunk_bytes / rows.nbytes)
            for chunk in (
                rows.slice(start, chunk_size)
                for start in range(0, len(rows), chunk_size)
            ):
                tree_leaves = _find_subtree_leaves(
                    branch,
                    trees,
                    group_batch.inputs[group.fit_no],
                    column_values(chunk),
                )
                scored_chunks.append(
                    _with_votes(
                        chunk, tree_leaves, group, depths_by_forest[group.forest_no]
                    )
                )
            return pa.concat_tables(scored_chunks)

        join_key = F.expr(f"shiftleft(bigint(grove_no), {NODE_BITS}) + branch")
        return meet(
            group_batch.route(encoded),
            subtrees.filter(f"branch != {CROWN}").withColumn("_cell", join_key),
            score_subtree,
            extend_schema(encoded, VOTE_FIELDS, ENCODED_COLUMNS),
            tile_scale=8,
        )


class CompressedTrees:
    """Complete trees, compressed for broadcast and decompressed only one group at a time."""

    def __init__(self, trees: Sequence[Nodes]):
        groups = (
            pickle.dumps(list(map(tuple, chunk)))
            for chunk in batched(trees, get_tree_group_size(trees))
        )
        self.groups = [
            (pa.compress(group, "zstd", asbytes=True), len(group)) for group in groups
        ]

    def leaves(
        self, inputs: InputMapping, values: np.ndarray
    ) -> Iterator[tuple[Nodes, np.ndarray]]:
        """Yield each tree with the index of the leaf that each row reaches in it."""
        for compressed, n_bytes in self.groups:
            trees = [
                Nodes(*fields)
                for fields in pickle.loads(
                    pa.decompress(compressed, n_bytes, "zstd", asbytes=True)
                )
            ]
            yield from find_leaves(trees, inputs, values)


def _find_subtree_leaves(
    branch: int, trees: Sequence[Nodes], inputs: InputMapping, values: np.ndarray
) -> Iterator[tuple[Nodes, np.ndarray]]:
    if branch == ROOT:
        return find_leaves(trees, inputs, values)
    return (
        (
            tree,
            descend(
                tree, inputs, values, np.searchsorted(tree.key & NODE_MASK, branch)
            ),
        )
        for tree in trees
    )


def _with_votes(
    rows: Batch,
    tree_leaves: Iterable[tuple[Nodes, np.ndarray]],
    group: TreeGroup,
    candidate_depths: Mapping[str, int],
) -> Batch:
    """Replace the encoded columns with ``VOTE_FIELDS``, given each tree and the leaf index of each row in it."""
    depths = np.array(list(candidate_depths.values()))
    votes = np.zeros((len(rows), len(depths) * len(group.class_weights)), np.int64)
    for tree, leaves in tree_leaves:
        votes += _class_probabilities_by_depth(tree, depths, group.class_weights).take(
            leaves, axis=0
        )
    forest_nos = np.full(len(rows), group.forest_no, np.int32)
    return append_columns(
        rows.drop_columns(ENCODED_COLUMNS),
        _forest_no=forest_nos,
        _votes=list_array(votes),
    )


def _assemble_tree(parts: Sequence[Nodes]) -> Nodes:
    """Merge a tree top and the subtrees that replace its open nodes into one tree."""
    return (
        merge(part.take(part.feature != OPEN) for part in parts)
        if len(parts) > 1
        else parts[0]
    )


def _with_ancestors(
    branches: Iterator[Nodes], tree_top: Nodes | None, branch: int
) -> Iterator[Nodes]:
    """Extend a subtree with its ancestor path from the tree top. A leaf of the tree top has only that path."""
    if tree_top is None:
        return branches
    path = np.searchsorted(
        tree_top.key,
        tree_top.key[0] & ~NODE_MASK | branch >> np.arange(branch.bit_length()),
    )
    return iter([merge([*branches, tree_top.take(path)])])


def _class_probabilities_by_depth(
    tree: Nodes, depths: np.ndarray, class_weights: Sequence[float]
) -> np.ndarray:
    """Return fixed-point class probabilities for a row ending at each node, with the tree truncated at each depth."""
    weighted_counts = tree.counts[:, :-1] * np.array(class_weights)
    totals = np.maximum(
        weighted_counts.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )
    probabilities = np.rint(weighted_counts / totals * VOTE_SCALE).astype(np.int64)
    node_no = tree.key & NODE_MASK
    excess_depth = np.maximum(np.frexp(node_no)[1][:, None] - 1 - depths, 0)
    return probabilities[
        np.searchsorted(node_no, node_no[:, None] >> excess_depth)
    ].reshape(len(probabilities), -1)
