"""Property-based tests of the split search on small inputs. These tests do not need a SparkSession."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairfold.models import tree_bitmaps, tree_crowns, tree_cuts, tree_nodes
from fairfold.models.tree_cuts import SplitEvaluator, Search
from fairfold.models.tree_nodes import (
    LEAF,
    HistogramBins,
    InputMapping,
    TreeParams,
    TrainingSample,
    descend,
)

N_VALUES, N_LEVELS = 6, 3
CLASS_WEIGHTS = np.array([1.0, 2.5, 0.5])
INPUTS = InputMapping(2, [N_LEVELS])

VALUES = st.integers(0, N_VALUES - 1)
TABLES = st.lists(
    st.tuples(VALUES, VALUES, st.integers(0, N_LEVELS - 1), st.integers(0, 2)),
    min_size=1,
    max_size=40,
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def fit_tree(table: np.ndarray, min_leaf: int, max_depth: int, n_tried: int):
    """Fit a tree on (numeric, numeric, categorical, label) rows and return it with each row's leaf index."""
    values = table[:, :3].astype(float)
    params = TreeParams(
        INPUTS,
        np.arange(2 + N_LEVELS),
        n_tried,
        CLASS_WEIGHTS,
        min_leaf,
        max_depth,
        False,
        0,
    )
    tree = TrainingSample(values, table[:, 3], np.arange(len(table))).grow(
        params, np.array([1])
    )
    return tree, descend(tree, INPUTS, values)


def gini_impurity(labels: np.ndarray, groups: np.ndarray) -> float:
    weighted_counts = [
        np.bincount(labels[groups == group], minlength=3) * CLASS_WEIGHTS
        for group in np.unique(groups)
    ]
    return sum(
        counts.sum() - counts @ counts / counts.sum() for counts in weighted_counts
    )


@deterministic_settings
@given(TABLES.map(np.array), st.integers(1, 4))
def test_chosen_split_minimizes_gini_impurity(table, min_leaf):
    split_masks = [
        table[:, column] <= value for column in (0, 1) for value in range(N_VALUES)
    ]
    split_masks += [table[:, 2] == level for level in range(N_LEVELS)]
    valid_masks = [
        mask
        for mask in split_masks
        if mask.all() or min_leaf <= mask.sum() <= len(mask) - min_leaf
    ]
    _, leaves = fit_tree(table, min_leaf, max_depth=1, n_tried=2 + N_LEVELS)
    assert gini_impurity(table[:, 3], leaves) == pytest.approx(
        min(gini_impurity(table[:, 3], mask) for mask in valid_masks)
    )


@deterministic_settings
@given(TABLES.map(np.array))
def test_leaves_have_correct_counts_and_are_pure_unless_features_are_identical(table):
    tree, leaves = fit_tree(table, min_leaf=1, max_depth=30, n_tried=1)
    assert set(leaves) == set(np.flatnonzero(tree.feature == LEAF))
    for leaf in set(leaves):
        leaf_rows = table[leaves == leaf]
        assert tree.counts[leaf].tolist() == [
            *np.bincount(leaf_rows[:, 3], minlength=3),
            len(leaf_rows),
        ]
        assert (
            len(set(leaf_rows[:, 3])) == 1
            or len(np.unique(leaf_rows[:, :3], axis=0)) == 1
        )


@pytest.mark.parametrize("min_leaf, n_tried", [(1, 1), (1, 7), (5, 3), (40, 7)])
def test_reusing_parent_histograms_matches_recounting_each_node(
    monkeypatch, min_leaf, n_tried
):
    rng = np.random.default_rng(0)
    numeric_features = [
        rng.integers(0, 4, 3000),
        rng.random(3000),
        rng.integers(0, 100, 3000),
        np.ones(3000),
    ]
    values = np.column_stack([*numeric_features, rng.integers(-1, N_LEVELS, 3000)])
    labels = (
        values[:, 0]
        + (values[:, 2] > 30)
        + (values[:, 4] == 1)
        + (rng.random(3000) < 0.2)
    ) % 3
    params = TreeParams(
        InputMapping(4, [N_LEVELS]),
        np.arange(7),
        n_tried,
        CLASS_WEIGHTS,
        min_leaf,
        30,
        True,
        0,
    )
    roots = np.arange(3) << tree_nodes.NODE_BITS | 1

    with_reuse = TrainingSample(values, labels, np.arange(3000))
    monkeypatch.setattr(tree_nodes, "NARROW_VALUES", 0)
    without_reuse = TrainingSample(values, labels, np.arange(3000))
    assert list(with_reuse.first_bins) == [0, 2, 3, 4] and not without_reuse.first_bins
    np.testing.assert_equal(
        with_reuse.grow(params, roots), without_reuse.grow(params, roots)
    )


@pytest.mark.parametrize("max_tree_nodes", [0, 40, tree_bitmaps.MAX_TREE_NODES])
@pytest.mark.parametrize("n_rows", [0, 1, 64, 2500])
def test_bitmap_leaf_lookup_matches_tree_traversal(monkeypatch, max_tree_nodes, n_rows):
    rng = np.random.default_rng(0)
    tables = [
        np.column_stack([rng.integers(0, n, 300) for n in (50, 4, N_LEVELS, 3)])
        for _ in range(6)
    ]
    trees = [
        fit_tree(table, 1, depth, 2)[0]
        for table, depth in zip([*tables, tables[0][:1]], (1, 2, 3, 5, 30, 30, 1))
    ]
    # Cover values equal to the thresholds, out-of-range and missing values, and an unseen categorical level.
    numeric_features = rng.choice(
        np.concatenate([trees[4].threshold, range(50), [-np.inf, np.inf, np.nan]]),
        (n_rows, 2),
    )
    values = np.column_stack([numeric_features, rng.integers(-1, N_LEVELS, n_rows)])
    values[1000:1200] = values[:1]

    monkeypatch.setattr(tree_bitmaps, "MAX_TREE_NODES", max_tree_nodes)
    monkeypatch.setattr(tree_bitmaps, "TREES_AT_ONCE", 3)
    leaves_per_tree = list(tree_bitmaps.find_leaves(trees, INPUTS, values))
    assert sorted(id(tree) for tree, _ in leaves_per_tree) == sorted(map(id, trees))
    for tree, leaves in leaves_per_tree:
        np.testing.assert_array_equal(leaves, descend(tree, INPUTS, values))


def run_split_search(
    params: TreeParams, values: np.ndarray, labels: np.ndarray
) -> tuple[Search, list[int]]:
    """Run the root node's split search to completion and return it with the number of non-empty bins per pass."""
    (sample_weights,) = params.draws(np.array([1]), np.arange(len(labels)))
    bin_args = (
        values[sample_weights > 0],
        labels[sample_weights > 0],
        sample_weights[sample_weights > 0],
        len(params.class_weights),
    )
    search = Search.begin(params)
    evaluator = SplitEvaluator(params, 1)
    bins_per_pass = []
    while search.ranges:
        range_nos, _, low, high, counts = map(
            np.concatenate,
            zip(*tree_crowns._compute_nonempty_bins(search.ranges, *bin_args)),
        )
        partial_results = [search._replace(ranges=[])]
        for range_no, value_range in enumerate(search.ranges):
            mask = range_nos == range_no
            partial_results.append(
                evaluator.examine(
                    value_range,
                    HistogramBins(
                        range_nos[mask], low[mask], high[mask], counts[mask].T
                    ),
                    search.whole,
                )
            )
        search = evaluator.combine(partial_results)
        bins_per_pass.append(len(range_nos))
    return search, bins_per_pass


VALUE_TRANSFORMS = [
    lambda x: x,
    lambda x: 1e9 + x * 1e-3,
    lambda x: np.where(x < 0.5, -999, x),
    lambda x: np.exp(x * 150) * np.sign(x),
    lambda x: np.round(x) * 0.0,
    lambda x: 1 + np.round(x * 3) * 2.0**-52,
]


@settings(deterministic_settings, max_examples=150)
@given(
    st.integers(0, 9999),
    st.tuples(*[st.sampled_from(VALUE_TRANSFORMS)] * 2),
    st.sampled_from([1, 30]),
    st.integers(1, 5),
)
def test_histogram_refinement_matches_exhaustive_split_search(
    seed, transforms, min_leaf, n_tried
):
    rng = np.random.default_rng(seed)
    raw_values = rng.standard_normal((2, 300))
    values = np.column_stack(
        [
            *(transform(x) for transform, x in zip(transforms, raw_values)),
            rng.integers(-1, N_LEVELS, 300),
        ]
    )
    labels = np.digitize(
        rng.random(2) @ raw_values * (seed % 3) + rng.standard_normal(300), [-0.5, 1]
    )
    params = TreeParams(
        INPUTS,
        np.arange(2 + N_LEVELS),
        n_tried,
        CLASS_WEIGHTS,
        min_leaf,
        1,
        seed % 2 == 0,
        seed,
    )
    exact_tree = TrainingSample(values, labels, np.arange(300)).grow(
        params, np.array([1])
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tree_cuts, "CELLS", 8)
        patch.setattr(tree_cuts, "MAX_RANGES", 3)
        search, _ = run_split_search(params, values, labels)
    assert (search.best.feature, search.best.threshold) == (
        exact_tree.feature[0],
        exact_tree.threshold[0],
    )
    assert [search.whole.tolist(), search.best.left.tolist()] == exact_tree.counts[
        :2
    ].tolist()


@pytest.mark.parametrize("signal", [0, 1])
def test_large_node_search_converges_with_few_bins_even_on_pure_noise(signal):
    rng = np.random.default_rng(0)
    values = rng.standard_normal((500_000, 2))
    params = TreeParams(
        InputMapping(2, []), np.arange(2), 2, np.ones(2), 1, 1, False, 0
    )
    _, bins_per_pass = run_split_search(
        params,
        values,
        (signal * values[:, 1] > rng.standard_normal(500_000)).astype(int),
    )
    assert len(bins_per_pass) <= 4 and sum(bins_per_pass) < 0.05 * values.size
