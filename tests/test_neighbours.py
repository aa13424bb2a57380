import numpy as np
import pytest

from fairfold.operators import neighbours, pivots
from fairfold.operators.lookup import create_local_df
from tests import brute_force
from tests.support import records


def search(spark, queries, training, k, **options):
    query_df = create_local_df(
        spark,
        [(0, i, point) for i, point in enumerate(queries.tolist())],
        "fit_no int, id int, point array<double>",
    )
    train_data = [(0, i, i % 3, point) for i, point in enumerate(training.tolist())]
    train_data = create_local_df(
        spark, train_data, "fit_no int, row_id bigint, label int, point array<double>"
    )
    return [
        [entry.row_id for entry in row.neighbours]
        for row in sorted(
            neighbours.find_nearest_neighbours(
                query_df, train_data, k, **options
            ).collect()
        )
    ]


@pytest.fixture(scope="module")
def images(data_dir):
    """Return the labelled and unlabelled digits, followed by the standardized features of each."""
    rows = brute_force.load_samples(data_dir, "digits")
    labelled = rows.dropna(subset="class_code")
    unlabelled = rows[rows.class_code.isna()]
    return (
        labelled,
        unlabelled,
        *(
            brute_force.standardize(np.stack(pdf.features), np.stack(labelled.features))
            for pdf in (labelled, unlabelled)
        ),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("k", [1, 12])
def test_multi_cell_search_is_exact_with_ties_duplicates_and_outliers(spark, k):
    rng = np.random.default_rng(3)
    training = rng.integers(0, 9, (600, 3)) * 0.1 + 1000
    queries = rng.integers(-2, 12, (200, 3)) * 0.1 + 1000
    training[::3] = queries[::3] = training[0]
    queries[1] += 500
    assert (
        search(spark, queries, training, k, cell_rows=10)
        == brute_force.nearest_neighbours(queries, training, k)[0].tolist()
    )


def test_multi_level_pivot_search_is_exact_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(pivots, "FAN_OUT", 5)
    monkeypatch.setattr(pivots, "MAX_BROADCAST_BYTES", 0)
    training, queries = np.split(
        np.random.default_rng(4).standard_normal((700, 3)), [600]
    )
    assert (
        search(spark, queries, training, 4, cell_rows=15)
        == brute_force.nearest_neighbours(queries, training, 4)[0].tolist()
    )


def test_cells_probed_per_query_stay_stable_as_training_set_grows(spark, monkeypatch):
    monkeypatch.setattr(pivots, "FAN_OUT", 32)

    def make_points(n_rows: int, seed: int):
        coordinates = ", ".join(
            f"xxhash64(id, {seed}, {axis}) / 1e19" for axis in range(3)
        )
        return spark.range(n_rows).selectExpr(
            "0 AS fit_no",
            "id AS row_id",
            "0 AS label",
            f"array({coordinates}) AS point",
        )

    def measure_cells_and_rows_per_query(n_rows: int) -> tuple[float, float]:
        index = neighbours._NeighbourSearch(make_points(n_rows, 0), k=5, cell_rows=100)
        assert index.residents.groupBy("_cell").count().filter("count > 400").isEmpty()
        probes_df = index.visits(
            index.at_home(make_points(500, 1)).selectExpr("*", "0.5D AS _reach")
        )
        return probes_df.selectExpr(
            "1 + sum(bit_count(_members)) / 500", "1 + count(*) / 500"
        ).first()

    (cells_large, shuffled_rows), (cells_small, _) = map(
        measure_cells_and_rows_per_query, (30_000, 3000)
    )
    assert shuffled_rows < cells_large < 1.4 * cells_small


def test_fewer_training_rows_than_neighbours(spark):
    assert search(spark, np.array([[0.0]]), np.array([[2.0], [1.0]]), 5) == [[1, 0]]
    assert search(spark, np.array([[0.0]]), np.empty((0, 1)), 5) == []
