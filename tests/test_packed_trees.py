import pickle

import numpy as np

from fairfold.models.forest import CompressedTrees
from fairfold.models.tree_nodes import (
    NODE_BITS,
    InputMapping,
    TreeParams,
    TrainingSample,
    descend,
)


def test_compressed_trees_serialize_smaller_and_return_same_leaves():
    rng = np.random.default_rng(0)
    input_mapping = InputMapping(3, [])
    values = rng.normal(size=(300, 3))
    params = TreeParams(input_mapping, np.arange(3), 2, np.ones(2), 1, 30, True, 0)
    sample = TrainingSample(values, rng.integers(0, 2, 300), np.arange(300))
    trees = [
        sample.grow(params, np.array([tree_no << NODE_BITS | 1]))
        for tree_no in range(70)
    ]

    compressed = CompressedTrees(trees)
    assert len(pickle.dumps(compressed)) < len(pickle.dumps(trees)) / 3
    actual = {
        tree.key[0]: leaves for tree, leaves in compressed.leaves(input_mapping, values)
    }
    np.testing.assert_equal(
        actual, {tree.key[0]: descend(tree, input_mapping, values) for tree in trees}
    )
