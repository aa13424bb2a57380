"""Spark jobs that train forests: whole trees from bounded sample pools, and subtrees below the tops of large trees."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal, lookup_by_fit
from fairfold.models.base import TrainingSet
from fairfold.models.tree_crowns import TreeSpec, grow_tree_tops
from fairfold.models.tree_nodes import (
    NODE_BITS,
    NODE_MASK,
    OPEN,
    InputMapping,
    Nodes,
    TreeParams,
    TrainingSample,
    column_values,
    descend,
)
from fairfold.operators.batches import (
    extend_schema,
    list_array,
    to_matrix,
    ragged_array,
    split_by_column,
    append_columns,
)
from fairfold.operators.ordering import random_hash_sql
from fairfold.session import map_concurrently, get_shuffle_partitions
from fairfold.sources.scratch import materialize

# Below a tree top, a single task grows a subtree once it has at most half of the tree's rows and this many bytes.
BRANCH_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64
# Distributed trees are grown in batches whose tree tops total at most about this many nodes.
WAVE_NODES = 2**22
# Per-task limits: the maximum number of leaves held, and the approximate number of (tree, row) pairs per step.
GROVE_LEAVES = 2**22
ROWS_PER_STEP = 2**17
TASKS_PER_CORE = 3

# One row per tree and subtree, with one array element per node; ``counts`` has an array per class, then row counts.
# ``grove_no`` is the tree group and ``branch`` the subtree's root node. The tree top, if any, is stored as branch 0.
SUBTREE_SCHEMA = """grove_no int, tree_no int, branch bigint,
    node_no array<bigint>, feature array<int>, threshold array<double>, counts array<array<bigint>>"""
CROWN, ROOT = 0, 1


@dataclass(frozen=True)
class TreeGroup:
    """Consecutive trees of one forest that fit in a single task. Without ``max_samples``, a group has one tree."""

    fit_no: int
    forest_no: int
    first_tree: int
    n_trees: int
    class_weights: Sequence[float]
    max_samples: int | None

    def keys(self, node_no: int) -> np.ndarray:
        """Return the key of the given node in each tree of the group."""
        return (self.first_tree + np.arange(self.n_trees)) << NODE_BITS | node_no


@dataclass(frozen=True)
class TreeGroupBatch:
    """Tree groups (``groves``), by number, whose tree tops (``crowns``) are small enough to broadcast together."""

    groves: Mapping[int, TreeGroup]
    inputs: Mapping[int, InputMapping]
    crowns: Mapping[int, Nodes] = field(default_factory=dict)

    def rows_of(self, encoded: DataFrame) -> DataFrame:
        return encoded.filter(
            F.col("fit_no").isin(
                sorted({group.fit_no for group in self.groves.values()})
            )
        )

    def route(
        self, encoded: DataFrame, params: Sequence[TreeParams] | None = None
    ) -> DataFrame:
        """Add ``_cells``, the row's subtree key ``grove_no << 32 | branch`` for each tree group.

        For training, pass the groups' ``params``: a row is then routed only to open subtrees of trees that sampled it.
        """

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fit_no, rows in (
                item for batch in batches for item in split_by_column(batch, "fit_no")
            ):
                group_nos = [
                    group_no
                    for group_no, group in self.groves.items()
                    if group.fit_no == fit_no
                ]
                values = column_values(rows)
                subtree_roots = np.full((len(rows), len(group_nos)), ROOT)
                is_routed = np.ones(subtree_roots.shape, bool)
                for position, group_no in enumerate(group_nos):
                    if tree_top := self.crowns.get(group_no):
                        node_indices = descend(tree_top, self.inputs[fit_no], values)
                        subtree_roots[:, position] = (
                            tree_top.key[node_indices] & NODE_MASK
                        )
                        if params:
                            (sample_counts,) = params[group_no].draws(
                                tree_top.key[:1], rows["row_id"].to_numpy()
                            )
                            is_routed[:, position] = (sample_counts > 0) & (
                                tree_top.feature[node_indices] == OPEN
                            )
                subtree_keys = (np.array(group_nos) << NODE_BITS | subtree_roots)[
                    is_routed
                ]
                yield append_columns(
                    rows,
                    _cells=ragged_array(is_routed.sum(axis=1), pa.array(subtree_keys)),
                )

        return self.rows_of(encoded).mapInArrow(
            route_batches, extend_schema(encoded, "_cells array<bigint>")
        )


def grow_forests(
    training: TrainingSet, forests: Mapping[TreeGroup, TreeParams]
) -> tuple[Sequence[TreeGroup], list[Sequence[int]], DataFrame]:
    """Train the forests and return their tree groups, the group numbers in each batch, and the subtree table."""
    inputs = {
        forest.fit_no: forest_params.inputs for forest, forest_params in forests.items()
    }
    groups, params = zip(*_split_into_tree_groups(forests, training.sizes))
    max_subtree_rows = BRANCH_BYTES // (
        8 * params[0].inputs.n_columns + ROW_OVERHEAD_BYTES
    )
    # Each level of a tree top has fewer than n_rows / max_subtree_rows internal nodes.
    max_top_nodes = (
        2
        * max(group_params.max_depth for group_params in params)
        * math.ceil(max(training.sizes.values()) / max_subtree_rows)
    )

    group_batches = []
    for max_samples in dict.fromkeys(group.max_samples for group in groups):
        group_nos = [
            group_no
            for group_no, group in enumerate(groups)
            if group.max_samples == max_samples
        ]
        group_batches += (
            [group_nos]
            if max_samples
            else batched(group_nos, max(1, WAVE_NODES // max_top_nodes))
        )

    def grow_batch(group_nos: Sequence[int]) -> DataFrame:
        group_batch = TreeGroupBatch(
            {group_no: groups[group_no] for group_no in group_nos}, inputs
        )
        if max_samples := groups[group_nos[0]].max_samples:
            return materialize(
                _grow_from_pools(training, group_batch, params, max_samples)
            )
        return materialize(
            _grow_distributed_trees(training, group_batch, params, max_subtree_rows)
        )

    return (
        groups,
        group_batches,
        reduce(
            DataFrame.union,
            map_concurrently(training.stored.sparkSession, grow_batch, group_batches),
        ),
    )


def read_nodes(branches: pa.Table) -> Iterator[Nodes]:
    """Yield the nodes stored in each row of a subtree table."""
    columns = branches.select(
        ["tree_no", "node_no", "feature", "threshold", "counts"]
    ).columns
    for tree_no, *fields, counts in zip(*columns):
        node_no, feature, threshold = (
            list_scalar.values.to_numpy() for list_scalar in fields
        )
        yield Nodes(
            tree_no.as_py() << NODE_BITS | node_no,
            feature,
            threshold,
            to_matrix(counts.values).T,
        )


def _build_subtree_table(grove_no: int, branch: int, nodes: Nodes) -> pa.Table:
    tree_nos, sizes = np.unique(nodes.key >> NODE_BITS, return_counts=True)
    counts = [
        list_array(tree_counts.T)
        for tree_counts in np.split(nodes.counts, sizes.cumsum()[:-1])
    ]
    return pa.table(
        {
            "grove_no": np.full(len(sizes), grove_no, np.int32),
            "tree_no": tree_nos.astype(np.int32),
            "branch": np.full(len(sizes), branch),
            "node_no": ragged_array(sizes, pa.array(nodes.key & NODE_MASK)),
            "feature": ragged_array(sizes, pa.array(nodes.feature, pa.int32())),
            "threshold": ragged_array(sizes, pa.array(nodes.threshold)),
            "counts": ragged_array(
                np.full(len(sizes), nodes.counts.shape[1]), pa.concat_arrays(counts)
            ),
        }
    )


def _split_into_tree_groups(
    forests: Mapping[TreeGroup, TreeParams], sizes: Mapping[int, int]
) -> Iterator[tuple[TreeGroup, TreeParams]]:
    for forest, params in forests.items():
        rows_per_tree = (
            min(forest.max_samples, sizes[forest.fit_no])
            if forest.max_samples
            else math.inf
        )
        for tree_nos in batched(
            range(forest.n_trees),
            max(1, int(GROVE_LEAVES * params.min_leaf / rows_per_tree)),
        ):
            yield replace(forest, first_tree=tree_nos[0], n_trees=len(tree_nos)), params


def _grow_subtrees(
    sample: TrainingSample,
    params: TreeParams,
    grove_no: int,
    branch: int,
    keys: np.ndarray,
) -> Iterator[pa.Table]:
    for key_batch in batched(keys, math.ceil(ROWS_PER_STEP / len(sample.labels))):
        nodes = sample.grow(params, np.array(key_batch))
        yield _build_subtree_table(
            grove_no, branch, nodes.take(nodes.counts[:, -1] > 0)
        )


def _to_training_sample(rows: pa.Table) -> TrainingSample:
    return TrainingSample(
        column_values(rows), rows["label"].to_numpy(), rows["row_id"].to_numpy()
    )


def _grow_from_pools(
    training: TrainingSet,
    group_batch: TreeGroupBatch,
    params: Sequence[TreeParams],
    max_samples: int,
) -> DataFrame:
    """Hash-partition each fit's rows into disjoint pools and train its trees on the pools, assigned round-robin.

    Each row is shuffled once, regardless of the number of trees. Pools are replicated only when there are too few to
    keep the cores busy, so that several tasks can share a pool's trees.
    """
    n_pools = {
        fit_no: math.ceil(size / max_samples) for fit_no, size in training.sizes.items()
    }
    n_trees = max(
        group.first_tree + group.n_trees for group in group_batch.groves.values()
    )
    pools = [
        (fit_no, pool)
        for fit_no, count in n_pools.items()
        for pool in range(min(count, n_trees))
    ]
    n_replicas = math.ceil(
        TASKS_PER_CORE
        * training.stored.sparkSession.sparkContext.defaultParallelism
        / len(pools)
    )
    # Each task grows the trees for which ``tree_no % (n_replicas * n_pools[fit_no]) == slot``.
    slots = [
        (fit_no, pool + replica * n_pools[fit_no])
        for replica in range(n_replicas)
        for fit_no, pool in pools
    ]
    slots = [(fit_no, slot) for fit_no, slot in slots if slot < n_trees]
    tasks_by_pool = {
        fit_no: [[] for _ in range(min(count, n_trees))]
        for fit_no, count in n_pools.items()
    }
    for task, (fit_no, slot) in enumerate(slots):
        tasks_by_pool[fit_no][slot % n_pools[fit_no]].append(task)

    def grow_trees(key: tuple[pa.Scalar, ...], pool_rows: pa.Table) -> pa.Table:
        (fit_no, slot), sample, tables = (
            slots[key[0].as_py()],
            _to_training_sample(pool_rows),
            [],
        )
        for group_no, group in group_batch.groves.items():
            roots = group.keys(ROOT)
            is_assigned = (group.fit_no == fit_no) & (
                (roots >> NODE_BITS) % (n_replicas * n_pools[fit_no]) == slot
            )
            tables += _grow_subtrees(
                sample, params[group_no], group_no, ROOT, roots[is_assigned]
            )
        return pa.concat_tables(tables)

    pool = _assign_pool(training.seed, n_pools, F.col("fit_no"))
    return (
        _encode_used_pools(training, n_pools, n_trees)
        .withColumn(
            "_task",
            F.explode(F.get(lookup_by_fit(tasks_by_pool, "array<array<int>>"), pool)),
        )
        .repartitionById(len(slots), "_task")
        .groupBy("_task")
        .applyInArrow(grow_trees, SUBTREE_SCHEMA)
    )


def _assign_pool(seed: int, n_pools: Mapping[int, int], fit_no: Column) -> Column:
    """Return a row's pool number within a fit, based on a seeded hash of ``row_id``."""
    pool_counts = nested_literal(
        [n_pools.get(index) for index in range(max(n_pools) + 1)], "array<bigint>"
    )
    return F.pmod(
        F.expr(random_hash_sql(seed, "pool", "row_id")), F.get(pool_counts, fit_no)
    ).cast("int")


def _encode_used_pools(
    training: TrainingSet, n_pools: Mapping[int, int], n_trees: int
) -> DataFrame:
    """Encode only the rows in pools that are assigned a tree. This skips most rows of a large table."""
    fit_nos = F.filter(
        "fit_nos", lambda fit_no: _assign_pool(training.seed, n_pools, fit_no) < n_trees
    )
    return replace(
        training,
        stored=training.stored.withColumn("fit_nos", fit_nos).filter(
            "size(fit_nos) > 0"
        ),
    ).rows


def _grow_distributed_trees(
    training: TrainingSet,
    group_batch: TreeGroupBatch,
    params: Sequence[TreeParams],
    max_subtree_rows: int,
) -> DataFrame:
    """Split the large nodes without moving their rows, then shuffle each subtree's rows to one task and grow it."""
    spark = training.stored.sparkSession
    sizes = training.sizes
    tree_specs = {
        group_no: TreeSpec(
            group.fit_no,
            group.keys(ROOT).item(),
            params[group_no],
            min(max_subtree_rows, sizes[group.fit_no] // 2),
        )
        for group_no, group in group_batch.groves.items()
    }
    tree_tops = grow_tree_tops(training, tree_specs)

    def grow_subtree(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        group_no, branch = divmod(key[0].as_py(), 1 << NODE_BITS)
        return pa.concat_tables(
            _grow_subtrees(
                _to_training_sample(rows),
                params[group_no],
                group_no,
                branch,
                group_batch.groves[group_no].keys(branch),
            )
        )

    tree_top_table = pa.concat_tables(
        _build_subtree_table(group_no, CROWN, tree_top)
        for group_no, tree_top in tree_tops.items()
    )
    return (
        replace(group_batch, crowns=tree_tops)
        .route(training.rows, params)
        .selectExpr("* EXCEPT (_cells)", "explode(_cells) AS _cell")
        .repartition(get_shuffle_partitions(spark), "_cell")
        .groupBy("_cell")
        .applyInArrow(grow_subtree, SUBTREE_SCHEMA)
        .union(spark.createDataFrame(tree_top_table, SUBTREE_SCHEMA))
    )
