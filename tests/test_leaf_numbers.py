import numpy as np
import pytest

from fairfold.models.tree_bitmaps import owners


@pytest.mark.parametrize("n_leaves", [1, 2, 3, 255, 256, 257, 1000])
def test_leaf_bitmaps_decode_to_leaf_index_per_row(n_leaves):
    leaves = np.append(
        np.random.default_rng(0).integers(0, n_leaves, 190), [0, n_leaves - 1]
    )
    bitmaps = np.packbits(
        leaves == np.arange(n_leaves)[:, None], axis=1, bitorder="little"
    ).view("<u8")
    np.testing.assert_array_equal(owners(bitmaps), leaves)
