import pickle

import numpy as np
import pyarrow as pa

from fairfold.operators.batches import list_array, to_matrix
from fairfold.operators.encoding import ENCODED_COLUMNS
from fairfold.operators.fit_codes import FitCode, FitCodes, PackedRows, Precoded


def test_packed_rows_are_compact_and_match_unpacked_encoding():
    rng, n_rows = np.random.default_rng(0), 6000
    batch = pa.record_batch(
        {
            "label": rng.integers(0, 3, n_rows),
            "fit_nos": [[0, 1, 300][i % 3 :] for i in range(n_rows)],
            "numbers": list_array(rng.choice([np.nan, *range(300)], (n_rows, 2))),
            "level_keys": list_array(rng.integers(0, [4, 400], (n_rows, 2))),
        }
    )
    fitted_encoding = FitCode(
        *rng.random((3, 2)), np.arange(1, 400), rng.permutation(399), np.array([2, 7])
    )
    encodings = {0: fitted_encoding, 1: FitCode(), 2: fitted_encoding, 300: Precoded()}

    serialized = pickle.dumps(PackedRows.pack(batch))
    assert len(serialized) < batch.nbytes / 4 and b"fairfold" not in serialized
    expected = [
        (
            fit_no,
            rows["label"].to_numpy(),
            tuple(to_matrix(rows[name]).T for name in ENCODED_COLUMNS),
        )
        for fit_no, rows in FitCodes(encodings).by_fit(batch)
    ]
    np.testing.assert_equal(
        list(PackedRows(pickle.loads(serialized)).by_fit(encodings)), expected
    )
