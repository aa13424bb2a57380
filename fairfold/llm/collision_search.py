"""Approximate nearest neighbours by cosine, through collision counting.

The method is that of Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor search"
(2015). The vectors are partitioned by direction into shards of bounded size, and each shard's index is built once. A
query first searches the shard in which it lies. That gives a radius for all others: it visits only those whose border
is within the radius, several neighbouring ones at a time, and never widens its windows beyond it.
"""

import math
from collections.abc import Iterable
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fairfold.functions.columns import named_exprs
from fairfold.llm.corpus import group_without_coalescing, materialize_stage
from fairfold.llm.parcels import pack, unpack
from fairfold.llm.vectors import validate_vectors, rescale_rows
from fairfold.operators.batches import to_matrix
from fairfold.operators.lookup import LookupTable
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.operators.pivots import CELLS_PER_GROUP, PivotTree
from fairfold.operators.tiles import meet

SHARD_VECTORS = 4096
# The collision counters of so many queries stay in the processor's cache.
QUERY_BATCH_SIZE = 96
N_PAGES = 128
# Windows reach this many times the search radius to either side of the query.
BUCKET_HALF_WIDTH = 1.2
INITIAL_RADIUS = 0.25
# A distance that is derived from a cosine near 1 may be off by about this much.
RADIUS_EPSILON = 1e-7
NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class CollisionIndex:
    """For each of many random directions, the vectors of one shard sorted by their projection on it.

    Each sorted array is cut into pages, and a bitmap holds the vectors before each page. The vectors in a window are
    then the difference of two bitmaps, however wide it is. Windows are rounded outward, so no collision is lost.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        order: np.ndarray,
        firsts: np.ndarray,
        recall: float,
        seed: int,
    ):
        """Take up what :meth:`sorted_projections` found."""
        self.ids, self.firsts = ids, firsts
        self.vectors, self.lengths = rescale_rows(vectors)
        self.directions = _random_directions(len(order), vectors.shape[1], seed)
        self.before_page = np.zeros(
            (len(order), firsts.shape[1] + 1, math.ceil(len(ids) / 8)), np.uint8
        )
        next_pages = (
            np.arange(len(ids)) // math.ceil(len(ids) / N_PAGES) + 1
        ) * self.before_page.shape[2]
        for bitmaps, members in zip(self.before_page, order):
            np.add.at(
                bitmaps.ravel(),
                next_pages + (members >> 3),
                (1 << (members & 7)).astype(np.uint8),
            )
        for page in range(firsts.shape[1]):
            self.before_page[:, page + 1] |= self.before_page[:, page]
        self.threshold = collision_threshold(len(order), recall)

    @staticmethod
    def sorted_projections(
        vectors: np.ndarray, n_projections: int, seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each direction, the order of the vectors and the projection with which each page begins."""
        vectors, lengths = rescale_rows(vectors)
        projections = _random_directions(n_projections, vectors.shape[1], seed) @ (
            vectors.T / lengths
        )
        order = np.argsort(projections, axis=1)
        return order, np.take_along_axis(
            projections, order[:, :: math.ceil(len(vectors) / N_PAGES)], axis=1
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int
    ) -> pa.Table:
        """Rows of ``FOUND``: for each query, the ``k`` nearest of the vectors that were verified.

        Virtual rehashing widens the windows around a query until the radius covers the k-th distance found, or the
        query's bound. No two directions are further apart than 2, so by then all are verified.
        """
        queries, lengths = rescale_rows(queries)
        centres = self.directions @ (queries.T / lengths)
        is_open = self.ids != query_ids[:, None]
        ids = [self.ids[:0]] * len(queries)
        scores = [np.empty(0)] * len(queries)
        active, radii = np.arange(len(queries)), np.where(
            bounds < 2, bounds, INITIAL_RADIUS
        )
        while len(active):
            frequent = (
                self._frequent(centres[:, active], BUCKET_HALF_WIDTH * radii)
                | (radii >= 2)[:, None]
            )
            frequent &= is_open[active]
            is_open[active] &= ~frequent
            for query, new in zip(active, map(np.flatnonzero, frequent)):
                cosines = np.einsum("ij,j->i", self.vectors[new], queries[query]) / (
                    self.lengths[new] * lengths[query]
                )
                verified = np.append(ids[query], self.ids[new]), np.append(
                    scores[query], cosines
                )
                ids[query], scores[query] = _best(*verified, k)
            kth_scores = np.array(
                [
                    scores[query][-1] if len(scores[query]) == k else -1
                    for query in active
                ]
            )
            kth_distances = np.minimum(
                np.sqrt(np.clip(2 - 2 * kth_scores, 0, 4)), bounds[active]
            )
            wider = np.minimum.reduce(
                [2 * radii, radii + INITIAL_RADIUS * 2, kth_distances]
            )
            active, radii = active[kth_distances > radii], wider[kth_distances > radii]
        owners = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            [owners, np.concatenate(ids), np.concatenate(scores)],
            schema=NEIGHBOUR_SCHEMA,
        )

    def _frequent(self, centres: np.ndarray, reaches: np.ndarray) -> np.ndarray:
        """For each query and vector, whether the vector is in at least ``threshold`` of the query's windows."""

        def window(
            firsts: np.ndarray, before_page: np.ndarray, centre: np.ndarray
        ) -> np.ndarray:
            lows, highs = np.searchsorted(firsts, [centre - reaches, centre + reaches])
            return before_page[highs] ^ before_page[np.maximum(lows - 1, 0)]

        windows = map(window, self.firsts, self.before_page, centres)
        bitmaps = bits_meeting_threshold(
            windows, (len(reaches), self.before_page.shape[2]), self.threshold
        )
        return np.unpackbits(
            bitmaps, axis=1, count=len(self.ids), bitorder="little"
        ).view(bool)


def bits_meeting_threshold(
    bitmaps: Iterable[np.ndarray], shape: tuple[int, ...], threshold: int
) -> np.ndarray:
    """The bits that are set in at least ``threshold`` of the byte arrays.

    Every bit has a binary counter whose digits lie in separate arrays, so one operation advances many counters. They
    start ``threshold`` short of overflowing, and the overflow is the answer.
    """
    n_digits = threshold.bit_length()
    start = 2**n_digits - threshold
    *digits, overflow = (
        np.full(shape, 0xFF * (start >> place & 1), np.uint8)
        for place in range(n_digits + 1)
    )
    for carry in bitmaps:
        for digit in digits:
            added, carry = carry, digit & carry
            digit ^= added
        overflow |= carry
    return overflow


def _random_directions(n_projections: int, width: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((n_projections, width))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, in order. Ties go to the smaller id."""
    if len(scores) > k:
        contending = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[contending], scores[contending]
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def collision_threshold(n_projections: int, recall: float) -> int:
    """The most collisions that a vector right at the search radius reaches with probability ``recall``."""
    chance = 2 * NormalDist().cdf(BUCKET_HALF_WIDTH) - 1
    distribution = np.ones(1)
    for _ in range(n_projections):
        distribution = np.convolve(distribution, [1 - chance, chance])
    return int(np.searchsorted(np.cumsum(distribution), 1 - recall))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    n_projections: int = 96,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """For each query, ``k`` near vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and the exact cosine ``score``.

    Both tables have ``vec_id`` and ``embedding``, and every row is indexed. Each true neighbour is found with a
    probability of at least ``recall``; more projections make for fewer vectors to verify. A query never finds its own
    id, gets all candidates if there are no more than ``k``, and ties go to the smaller id.

    Rows without an id, and vectors that are null, empty, zero or not finite, take no part. Repeated ids count once.
    Only vectors of equal length are compared. Other columns are ignored, whatever their names. If either table is
    empty, so is the result.
    """
    if k < 1 or n_projections < 1 or not 0 < recall <= 1:
        raise ValueError("k and n_projections must be positive, and recall in (0, 1]")
    # Of equal vectors only the first few can be found, one of which may be the query.
    copy_no = "row_number() OVER (PARTITION BY xxhash64(embedding), embedding ORDER BY vec_id) AS copy_no"
    distinct = (
        _filter_valid_vectors(vectors)
        .selectExpr("*", copy_no)
        .where(f"copy_no <= {k + 1}")
    )
    shards = PivotTree(materialize_stage(_to_unit_points(distinct)), SHARD_VECTORS)

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row_id")
        own = shard["row_id"].to_numpy(), to_matrix(shard["embedding"])
        packed = pack(
            [*own, *CollisionIndex.sorted_projections(own[1], n_projections, seed)]
        )
        return pa.table(
            {
                "_cell": shard["_cell"][:1],
                "member": shard["member"][:1],
                "packed": [packed],
            }
        )

    def search(group: int, visitors: pa.Table, stored: pa.Table) -> pa.Table:
        found = [NEIGHBOUR_SCHEMA.empty_table()]
        for member, packed in zip(stored["member"].to_pylist(), stored["packed"]):
            if asking := visitors.filter(
                visitors["_members"].to_numpy() >> member & 1 == 1
            ).combine_chunks():
                index = CollisionIndex(*unpack(packed.as_py()), recall, seed)
                for some in asking.to_batches(QUERY_BATCH_SIZE):
                    ids = some["row_id"].to_numpy()
                    bounds = some["_bound"].to_numpy()
                    found.append(
                        index.search(ids, to_matrix(some["embedding"]), bounds, k)
                    )
        return pa.concat_tables(found)

    # A group of shards whose vectors no pivot can tell apart is dealt into parts by hash.
    placed = shards.residents.selectExpr(
        "row_id",
        "embedding",
        f"_cell div {CELLS_PER_GROUP} AS group",
        f"_cell % {CELLS_PER_GROUP} AS member",
    )
    parts = LookupTable(
        placed.groupBy("group").agg(
            *named_exprs(
                n_parts=f"ceil(count(*) / {4 * CELLS_PER_GROUP * SHARD_VECTORS})"
            )
        ),
        ["group"],
    )
    dealt = parts.attach(placed).selectExpr(
        "*", "xxhash64(group, pmod(xxhash64(row_id), n_parts)) AS _cell"
    )
    indexes = materialize_stage(
        group_without_coalescing(dealt, "_cell", "member").applyInArrow(
            build, "_cell bigint, member bigint, packed binary"
        )
    )

    def visit(visits: DataFrame) -> DataFrame:
        cells = "transform(sequence(0L, n_parts - 1), part -> xxhash64(group, part)) AS _cells"
        visitors = parts.attach(visits).selectExpr(
            "row_id", "embedding", "_bound", "_members", cells
        )
        return meet(visitors, indexes, search, from_arrow_schema(NEIGHBOUR_SCHEMA))

    def best(found: DataFrame) -> DataFrame:
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return found.selectExpr("query_id", rank, "vec_id", "score").where(
            f"rank <= {k}"
        )

    asked = shards.home_cells(
        _to_unit_points(_filter_valid_vectors(queries))
    ).withColumnRenamed("_cell", "home")
    home_group = f"home div {CELLS_PER_GROUP}"
    home_member = f"shiftleft(1L, int(home % {CELLS_PER_GROUP}))"
    at_home = best(
        visit(
            asked.select(
                "*", *named_exprs(group=home_group, _members=home_member, _bound="2D")
            )
        )
    )
    if not shards.levels:
        return at_home

    at_home = materialize_stage(at_home)
    last_places = at_home.where(f"rank = {k}").selectExpr("query_id AS row_id", "score")
    radius = f"sqrt(greatest(2 - 2 * nvl(score, -1), 0)) + {RADIUS_EPSILON}"
    reached = shards.groups_in_reach(
        asked.join(last_places, "row_id", "left").select(
            "*", *named_exprs(_bound=radius)
        )
    )
    elsewhere = f"_members & ~if(_cell = {home_group}, {home_member}, 0) AS _members"
    visits = reached.selectExpr(
        "* EXCEPT (_cell, _members)", "_cell AS group", elsewhere
    ).where("_members != 0")
    return best(at_home.drop("rank").union(visit(visits)))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return validate_vectors(rows).where("embedding IS NOT NULL")


def _to_unit_points(rows: DataFrame) -> DataFrame:
    """The rows as a :class:`PivotTree` takes them, with the unit vector as ``point`` and the length as ``fit_no``."""

    def divided(vector: str, by: str) -> str:
        return f"zip_with({vector}, array_repeat({by}, size({vector})), (x, by) -> x / by) AS point"

    kept = "vec_id AS row_id", "size(embedding) AS fit_no", "embedding"
    scaled = rows.selectExpr(
        *kept,
        divided("embedding", "greatest(array_max(embedding), -array_min(embedding))"),
    )
    return scaled.selectExpr(
        "* EXCEPT (point)",
        divided("point", "sqrt(aggregate(point, 0D, (s, x) -> s + x * x))"),
    )
