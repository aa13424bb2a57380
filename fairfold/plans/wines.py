"""K-means clustering of the wines dataset on standardized chemical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.models.kmeans import (
    ClusterSweep,
    SilhouetteMethod,
    assign_clusters,
    fit_best_kmeans,
    build_centroid_table,
    sweep_clusters,
)
from fairfold.models.linear import fit_pca
from fairfold.operators import metrics
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.operators.scaling import Scaler
from fairfold.plans.inputs import DatasetCatalog, read_dataset_samples
from fairfold.sources.results import publish
from fairfold.sources.scratch import materialize

__all__ = ["kmeans", "wine_cluster_study"]

DATASET = "wines"
CLUSTER_COUNTS = (2, 3, 4, 5, 6, 7, 8)
N_STARTS = 20


class _StandardizedSamples:
    """A dataset's samples, with the standardized features in the ``point`` column."""

    def __init__(self, spark: SparkSession, data_dir: str, dataset: str):
        samples = read_dataset_samples(spark, data_dir, dataset).drop("outcome")
        self._dataset = dataset
        self._scaler = Scaler.fit(samples, "features", ["dataset"])
        self.rows = materialize(self._scaler.transform(samples, "features", "point"))

    def sweep(
        self, ks: Sequence[int], seed: int, silhouette: SilhouetteMethod = "sampled"
    ) -> ClusterSweep:
        return sweep_clusters(
            self.rows,
            "sample_id",
            "point",
            "class_code",
            ks,
            N_STARTS,
            seed,
            silhouette,
        )

    def in_original_units(self, centres: DataFrame) -> DataFrame:
        """Inverse-transform the standardized ``centre`` column into a ``features`` column."""
        return self._scaler.inverse(
            centres.withColumn("dataset", F.lit(self._dataset)), "centre", "features"
        )


def sweep_wine_clusters(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    silhouette: SilhouetteMethod = "sampled",
) -> ClusterSweep:
    """Run the cluster count sweep of :func:`wine_cluster_study` without writing its reports."""
    return _StandardizedSamples(spark, data_dir, DATASET).sweep(ks, seed, silhouette)


def kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dataset: str = DATASET,
    k: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the samples with k-means, keeping the best of 20 initializations.

    Writes the ``assignments``, and the ``centres`` with their cluster sizes and the inertia.
    """
    standardized = _StandardizedSamples(spark, data_dir, dataset)
    clusterings = fit_best_kmeans(
        standardized.rows, "sample_id", "point", [k], N_STARTS, seed
    )
    assignments = assign_clusters(standardized.rows, "point", clusterings).select(
        "sample_id", "cluster_no", "centre_distance"
    )
    with publish(spark, "kmeans", output_dir) as run:
        centres = standardized.in_original_units(
            build_centroid_table(spark, clusterings)
        )
        return run.write_all(assignments=assignments, centres=centres)["assignments"]


def wine_cluster_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ks: Sequence[int] = CLUSTER_COUNTS,
    silhouette: SilhouetteMethod = "sampled",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select k by silhouette score without using labels, then compare the clusters with the true classes.

    The 'sampled' ``silhouette`` is within 0.01 of the 'exact' one, whose cost is quadratic in the row count.
    Writes the ``sweep`` and all ``assignments``. For the selected clustering, also writes its ``profile``, its rows
    and centres projected onto two principal components, and the ``classes_by_cluster`` contingency table.
    """
    standardized = _StandardizedSamples(spark, data_dir, DATASET)
    catalog = DatasetCatalog(spark, data_dir)
    sweep = standardized.sweep(ks, seed, silhouette)
    selected = {sweep.selected_k: sweep.clusterings[sweep.selected_k]}
    clustered_df = materialize(
        assign_clusters(standardized.rows, "point", selected).drop("point")
    )
    centres = standardized.in_original_units(build_centroid_table(spark, selected))
    projection = fit_pca(standardized.rows, "features").project("features")
    pc_columns = [projection[0].alias("pc1"), projection[1].alias("pc2")]
    labelled_df = clustered_df.filter("class_code IS NOT NULL").selectExpr(
        "dataset", "class_code AS actual", "cluster_no AS predicted"
    )
    crosstab = metrics.crosstab(labelled_df, ["dataset"]).toDF(
        "dataset", "class_code", "cluster_no", "n_rows"
    )
    with publish(spark, "wine_cluster_study", output_dir) as run:
        run.write_all(
            sweep=sweep.summary,
            assignments=sweep.assignments,
            profile=catalog.name_features(
                metrics.cluster_profile(clustered_df, ["dataset", "cluster_no"])
            ),
            projected_rows=clustered_df.select("sample_id", "cluster_no", *pc_columns),
            projected_centres=centres.select("cluster_no", *pc_columns),
            classes_by_cluster=catalog.name_classes(crosstab),
        )
    return sweep.summary
