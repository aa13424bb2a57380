"""Mine hard negatives for contrastive training: rows with another label that score just below an anchor's positives.

Candidates are partitioned by locality, and each partition gets one cover tree, used for both positives and negatives.
An anchor first searches only the most promising tree, which tightens its score windows. It is then routed to only those
trees whose root bounds allow a better match. The roots are split into pages of bounded size, so no vector is broadcast.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairfold.functions.columns import named_exprs
from fairfold.llm.corpus import group_without_coalescing, materialize_stage
from fairfold.llm.cover_tree import NO_SCORE, OVERFLOW, BallNodes, CoverTree, Queries
from fairfold.llm.parcels import pack, unpack
from fairfold.operators import tiles
from fairfold.operators.batches import (
    extend_schema,
    list_array,
    to_matrix,
    ragged_array,
    append_columns,
)
from fairfold.operators.lookup import LookupTable
from fairfold.operators.pivots import PivotTree
from fairfold.sources.scratch import scratch_scope

TREE_ROWS = 8192
PAGE_TREES = 512
ANCHOR_BATCH_SIZE = 2048
TREE_SCHEMA = """_cell bigint, fit_no int, packed binary, labels array<bigint>,
    centres array<double>, norms double, radii double, min_labels bigint, max_labels bigint"""
CANDIDATE_COLUMNS = ["anchor_id", "window", "vec_id", "score"]


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    min_share: float = 0.5,
    max_share: float = 0.95,
    scale: int = 256,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets, found by exact search.

    The output columns are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Both inputs have ``vec_id``, ``embedding`` and ``label``. Each component x is quantized to ``floor(scale * x)``, and
    a score is the exact inner product with the anchor. Rows are ranked by descending score, with ties broken by the
    smaller id. An anchor's positives are the top ``n_positives`` other rows with its label. Each positive is paired
    with the top ``n_negatives`` rows of other labels, ranked from 1, that score between ``min_share`` and ``max_share``
    times its own score. A positive that scores below zero therefore has no negatives.

    Rows with a null id, label or vector are ignored, as are vectors with a null, infinite or NaN component. Zero
    vectors are valid. Only vectors of the same dimension are compared, and a component or score that overflows 64 bits
    is treated as infinite. Rows are deduplicated by id, independently of input order. Other columns are ignored,
    regardless of their names. If either input is empty, the result is empty.
    """
    if (
        min(n_positives, n_negatives, scale, tree_rows - 1) < 1
        or not 0 <= min_share <= max_share <= 1
    ):
        raise ValueError(
            "counts and scale must be positive, and the shares must be in order between 0 and 1"
        )
    with scratch_scope(vectors.sparkSession) as retain:
        anchors = materialize_stage(
            _quantize_vectors(anchors, scale).withColumnRenamed("row_id", "anchor_id")
        )
        forest = _CoverForest(
            _quantize_vectors(vectors, scale),
            max(n_positives, n_negatives),
            tree_rows,
            anchors.count(),
        )

        unbounded_anchors = anchors.selectExpr(
            "*", f"array({NO_SCORE + 1}L) AS lows", f"array({OVERFLOW - 1}L) AS highs"
        )
        positives = materialize_stage(
            forest.search(unbounded_anchors, n_positives, same_label=True)
        )

        positive_scores = positives.groupBy("anchor_id").agg(
            *named_exprs(scores="sort_array(collect_list(score), false)")
        )
        # Anchors with fewer than n_positives positives are padded with empty score windows (low > high).
        lows_sql = _per_positive_sql(
            n_positives, f"-{_floor_fraction_sql('-score', min_share)}", missing=1
        )
        highs_sql = _per_positive_sql(
            n_positives, _floor_fraction_sql("score", max_share), missing=0
        )
        bounded_anchors = anchors.join(positive_scores, "anchor_id").select(
            *anchors.columns, *named_exprs(lows=lows_sql, highs=highs_sql)
        )
        negatives = forest.search(
            materialize_stage(bounded_anchors), n_negatives, same_label=False
        )

        positive_pairs = positives.selectExpr(
            "anchor_id",
            "rank - 1 AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
        triplets = negatives.join(positive_pairs, ["anchor_id", "window"]).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return retain(materialize_stage(triplets))


class _CoverForest:
    """Materialized cover trees over all candidates, for top-k searches with up to ``max_k`` and ``n_anchors``."""

    def __init__(
        self, candidates: DataFrame, max_k: int, tree_rows: int, n_anchors: int
    ):
        self.n_anchors = n_anchors
        # Among rows with the same vector and label, only the first max_k + 1 are needed, since one of them may be the
        # anchor itself. Spark also applies this limit before the shuffle.
        duplicate_rank_sql = "row_number() OVER (PARTITION BY xxhash64(point), label, point ORDER BY row_id) AS copy_no"
        capped_candidates = (
            candidates.selectExpr("*", duplicate_rank_sql)
            .where(f"copy_no <= {max_k + 1}")
            .drop("copy_no")
        )
        partitioned = PivotTree(
            materialize_stage(capped_candidates), tree_rows // 2
        ).residents
        cell_sizes = LookupTable(partitioned.groupBy("_cell").count(), ["_cell"])
        tree_id_sql = f"xxhash64(_cell, pmod(xxhash64(row_id), ceil(count / {tree_rows}))) AS tree"
        self.trees = materialize_stage(
            group_without_coalescing(
                cell_sizes.attach(partitioned).selectExpr("*", tree_id_sql), "tree"
            ).applyInArrow(_build_tree, TREE_SCHEMA)
        )
        self.n_trees = self.trees.count()
        page_counts = self.trees.groupBy("fit_no").agg(
            *named_exprs(n_pages=f"ceil(count(*) / {PAGE_TREES})")
        )
        self.pages = LookupTable(page_counts, ["fit_no"])

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` matches per anchor and score window, as ``CANDIDATE_COLUMNS`` plus ``rank``.

        The anchors' ``lows`` and ``highs`` arrays must all have the same length.
        """
        # Tighter windows help by pruning other trees, so skip the first pass when there is only one.
        if self.n_trees > 1:
            kth_matches = (
                self._visit(anchors, k, same_label, only_best=True)
                .where(f"rank = {k}")
                .groupBy("anchor_id")
            )
            lower_bounds = kth_matches.agg(
                *named_exprs(
                    floors="map_from_entries(collect_list(struct(window, score)))"
                )
            )
            tightened_lows = F.expr(
                "transform(lows, (low, window) -> nvl(try_element_at(floors, bigint(window)), low))"
            )
            anchors = (
                anchors.join(lower_bounds, "anchor_id", "left")
                .withColumn("lows", tightened_lows)
                .drop("floors")
            )
        return self._visit(anchors, k, same_label, only_best=False)

    def _meet(
        self,
        queries: DataFrame,
        index: DataFrame,
        compare: Callable,
        schema: StructType,
    ) -> DataFrame:
        """Cogroup by cell like :func:`fairfold.operators.tiles.meet`, skipping its counts if all anchors fit a tile."""
        if self.n_anchors > tiles.TILE_VISITORS:
            return tiles.meet(queries, index, compare, schema)
        exploded_queries = queries.selectExpr(
            "* EXCEPT (_cells)", "explode(_cells) AS _cell"
        )

        def compare_cell(
            key: tuple[pa.Scalar, ...], query_rows: pa.Table, index_rows: pa.Table
        ) -> pa.Table:
            return (
                compare(key[0].as_py(), query_rows.drop_columns("_cell"), index_rows)
                if len(query_rows)
                else pa.table({})
            )

        return (
            group_without_coalescing(exploded_queries, "_cell")
            .cogroup(group_without_coalescing(index, "_cell"))
            .applyInArrow(compare_cell, schema)
        )

    def _visit(
        self, anchors: DataFrame, k: int, same_label: bool, only_best: bool
    ) -> DataFrame:
        routed_schema = extend_schema(anchors, "_cells array<bigint>")

        def select_trees(page: int, query_rows: pa.Table, roots: pa.Table) -> pa.Table:
            if not len(roots):
                return pa.table({})
            balls = BallNodes(
                to_matrix(roots["centres"]),
                *(roots[name].to_numpy() for name in BallNodes._fields[1:]),
            )
            routed_batches = []
            for batch in query_rows.combine_chunks().to_batches(ANCHOR_BATCH_SIZE):
                costs = balls.misses(_build_queries(batch, same_label))
                for tree_costs, labels in (
                    zip(costs.T, roots["labels"]) if same_label else ()
                ):
                    tree_costs[~np.isin(batch["label"], labels.values)] = np.inf
                is_selected = costs < np.inf
                if only_best:
                    is_selected &= np.arange(len(roots)) == costs.argmin(
                        axis=1, keepdims=True
                    )
                tree_ids = (
                    roots["tree"].combine_chunks().take(np.nonzero(is_selected)[1])
                )
                routed_batches.append(
                    append_columns(
                        batch, _cells=ragged_array(is_selected.sum(axis=1), tree_ids)
                    )
                )
            return pa.Table.from_batches(routed_batches).cast(
                to_arrow_schema(routed_schema)
            )

        def search_tree(
            cell: int, query_rows: pa.Table, serialized_tree: pa.Table
        ) -> pa.Table:
            tree = CoverTree(*unpack(serialized_tree["packed"][0].as_py()))
            batches = query_rows.combine_chunks().to_batches(ANCHOR_BATCH_SIZE)
            batch_matches = (
                tree.search(_build_queries(batch, same_label), k).entries()
                for batch in batches
            )
            return pa.table(
                list(map(np.concatenate, zip(*batch_matches))), CANDIDATE_COLUMNS
            )

        roots = self.pages.attach(
            self.trees.drop("packed").withColumnRenamed("_cell", "tree")
        )
        roots = roots.selectExpr("*", "xxhash64(fit_no, pmod(tree, n_pages)) AS _cell")
        all_pages_sql = "transform(sequence(0L, n_pages - 1), page -> xxhash64(fit_no, page)) AS _cells"
        anchors_with_pages = self.pages.attach(anchors).selectExpr(
            "* EXCEPT (n_pages)", all_pages_sql
        )
        routed_anchors = self._meet(
            anchors_with_pages, roots, select_trees, routed_schema
        )
        schema = StructType.fromDDL(
            ", ".join(f"{name} bigint" for name in CANDIDATE_COLUMNS)
        )
        matches = self._meet(
            routed_anchors, self.trees.select("_cell", "packed"), search_tree, schema
        )
        rank_sql = "row_number() OVER (PARTITION BY anchor_id, window ORDER BY score DESC, vec_id) AS rank"
        return matches.selectExpr("*", rank_sql).where(f"rank <= {k}")


def _quantize_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Return one row per valid ``row_id``: its hashed ``label``, quantized ``point`` and dimension (``fit_no``)."""
    scaled_rows = rows.where("label IS NOT NULL").selectExpr(
        "bigint(vec_id) AS row_id",
        "xxhash64(string(label)) AS label",
        f"transform(embedding, x -> {scale} * double(x)) AS point",
    )
    valid_rows = scaled_rows.where(
        f"row_id IS NOT NULL AND forall(point, x -> abs(x) < double({OVERFLOW}))"
    )
    deduplicated = valid_rows.groupBy("row_id").agg(
        *named_exprs(first="min(struct(point, label))")
    )
    point_sql = "transform(first.point, x -> double(floor(x)))"
    return deduplicated.select(
        "row_id",
        "first.label",
        *named_exprs(point=point_sql, fit_no="size(first.point)"),
    )


def _floor_fraction_sql(score: str, share: float) -> str:
    """Build SQL that computes ``floor(share * score)`` without rounding error or overflow."""
    share = Fraction(share).limit_denominator(10**6)
    product_sql = f"CAST({score} AS decimal(19)) * {share.numerator}"
    return f"(({product_sql} - pmod({product_sql}, {share.denominator})) div {share.denominator})"


def _per_positive_sql(n_positives: int, bound_sql: str, missing: int) -> str:
    return f"concat(transform(scores, score -> {bound_sql}), array_repeat({missing}L, {n_positives} - size(scores)))"


def _build_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("row_id")
    tree = CoverTree.build(
        rows["row_id"].to_numpy(), rows["label"].to_numpy(), to_matrix(rows["point"])
    )
    root = tree.balls(slice(0, 1))
    columns = {
        "_cell": rows["tree"][:1],
        "fit_no": rows["fit_no"][:1],
        "packed": [pack(tree)],
    }
    columns["labels"] = list_array(np.unique(tree.labels)[None])
    return pa.table(columns | root._replace(centres=list_array(root.centres))._asdict())


def _build_queries(anchors: pa.RecordBatch, same_label: bool) -> Queries:
    ids_and_labels = (anchors[name].to_numpy() for name in ("anchor_id", "label"))
    return Queries(
        *ids_and_labels,
        *(to_matrix(anchors[name]) for name in ("point", "lows", "highs")),
        same_label,
    )
