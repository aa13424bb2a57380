"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees over bounded-size tiles.

1. Count the document frequency of each shingle. A document with too many shingles that occur nowhere else cannot match
   anything. Documents with identical shingle sets are deduplicated, keeping the smallest id as the representative.
2. Two similar sets share one of their rarest shingles (prefix filtering). For each such shingle, a set is assigned to
   the *candidate group* keyed by the first document with that shingle in its prefix (``home``) and by size class, so
   every similar pair shares at least one group.
3. Within a group, a set can overlap others only on the shingle that assigned it there and those after it, which bounds
   the size of its matches. The smaller set of any similar pair is a *hub*: one that could match a set of its own size.
   Pages that share a template but little else are not hubs, and are never paired with each other.
4. Small groups are packed together into tiles, and oversized groups are split into slices. Within each tile, a dual
   traversal of a signature tree finds the similar pairs.

Shingles are compared by 64-bit hashes.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs
from fairfold.llm.arrays import lengths_to_offsets, unique_per_row, ranges
from fairfold.llm.census import FeatureCounts, Features, map_with_feature_counts
from fairfold.llm.components import connected_components, local_components
from fairfold.llm.corpus import (
    BLOCK_BYTES,
    Blocks,
    group_without_coalescing,
    materialize_stage,
    join_document_results,
)
from fairfold.llm.signature_tree import find_similar_pairs
from fairfold.llm.texts import TextBuffer, window_hashes
from fairfold.operators.batches import ragged_array
from fairfold.sources.scratch import release, scratch_scope

# Upper bounds on the average number of sets and shingles per slice. A tile has one or two slices.
SLICE_SETS = 256
SHINGLES_PER_SLICE = 2**18
CANDIDATE_GROUP_KEYS = ["home", "size_class"]


class JaccardJoin:
    """A self-join that matches documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A document's set holds its distinct shingles of
    ``shingle_words`` words, taken from the full text without truncation; a shorter text is a single shingle. Null or
    blank text has an empty set and matches nothing. Rows with the same id are treated as one document, which has the
    matches of all its texts. Rows with a null id are ignored. Empty input produces no matches.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        block_bytes: int = BLOCK_BYTES,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.profiles = materialize_stage(
            map_with_feature_counts(
                Blocks.of(docs, block_bytes),
                partial(_extract_shingles, shingle_words),
                partial(_build_set_profiles, self.threshold),
                "doc_id bigint, text_key bigint, size bigint, set_id binary, shared array<bigint>, n_rare int",
            )
        )
        self.linkable = self.profiles.filter("set_id IS NOT NULL")
        set_aggs = (F.first(name).alias(name) for name in ("size", "shared", "n_rare"))
        self.sets = self._settle(
            self.linkable.groupBy("set_id").agg(
                F.min("doc_id").alias("doc_id"), *set_aggs
            )
        )
        self.members = self._circle_members()

    def copies(self) -> DataFrame:
        """Return each ``doc_id`` whose set duplicates an earlier document's, with the first as ``representative``."""
        representatives = self.sets.selectExpr("set_id", "doc_id AS representative")
        joined = self.linkable.select("doc_id", "set_id").join(
            representatives, "set_id"
        )
        return joined.filter("doc_id != representative").select(
            "doc_id", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return every similar pair ``a < b`` of documents, excluding the duplicates listed by :meth:`copies`.

        A cluster of near-duplicates has quadratically many pairs; :meth:`components` avoids enumerating them.
        """
        tiles = self._packed_tiles().unionByName(
            self._all_tiles(self._crowded().withColumn("in_core", F.lit(False)))
        )
        return self._search(tiles, only_spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return each matched document as ``node``, with the smallest id in its connected component as ``component``.

        In an oversized group, each slice is first compared only with its parent in a binary tree of slices. This
        connects a large cluster of near-duplicates with linear work. Only the sets outside the group's largest
        component are then compared with all the others.
        """
        sliced_members = self._crowded().selectExpr(
            "*", "pmod(xxhash64(set_id, home), n_slices) + 1 AS slice"
        )
        parent_child_members = sliced_members.selectExpr(
            "*",
            "explode(filter(array(slice, 2 * slice, 2 * slice + 1), i -> i BETWEEN 2 AND n_slices)) AS child",
        )
        tiles = self._packed_tiles().unionByName(
            _assign_tiles(parent_child_members, "home, child")
        )
        edges = self._search(tiles, only_spanning=True)
        components = connected_components(self._settle(edges.union(self.copies())))
        if self._crowded().isEmpty():
            return components

        labelled = self._crowded().join(components, F.expr("doc_id = node"), "left")
        labelled = labelled.withColumn("label", F.coalesce("component", "doc_id"))
        component_sizes = labelled.groupBy(*CANDIDATE_GROUP_KEYS, "label").count()
        largest_component = F.expr("max(struct(count, label)).label AS core")
        disconnected_groups = self._settle(
            component_sizes.groupBy(*CANDIDATE_GROUP_KEYS)
            .agg(largest_component, F.count("*").alias("parts"))
            .filter("parts > 1")
        )
        if disconnected_groups.isEmpty():
            return components
        flagged_members = self._settle(
            labelled.join(disconnected_groups, CANDIDATE_GROUP_KEYS).withColumn(
                "in_core", F.expr("label = core")
            )
        )
        cross_edges = self._settle(
            self._search(self._all_tiles(flagged_members), only_spanning=True)
        )
        return (
            components
            if cross_edges.isEmpty()
            else connected_components(cross_edges.union(components))
        )

    def _settle(self, rows: DataFrame) -> DataFrame:
        return materialize_stage(rows, like=self.profiles)

    def _circle_members(self) -> DataFrame:
        """Return one row per set and candidate group, for groups of at least two sets.

        A pair is compared in the size class of its smaller set.
        """
        explode_prefix_sql = "posexplode(slice(shared, 1, n_rare)) AS (rarer, shingle)"
        prefix_shingles = self.sets.selectExpr(
            "set_id", "doc_id", "size", "size(shared) AS n_shared", explode_prefix_sql
        )
        shingle_stats = prefix_shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("home"), F.count("*").alias("n_sets")
        )
        shingle_groups = self._settle(shingle_stats.filter("n_sets > 1").drop("n_sets"))
        min_match_size_sql = f"greatest(size * {self.threshold.numerator} div {self.threshold.denominator}, 1)"
        size_classes_sql = f"sequence({_size_class_sql(min_match_size_sql)}, {_size_class_sql('size')})"
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size_sql = f"max(n_shared - rarer) * {numerator + denominator}L div {numerator} - size AS largest_partner"
        assignments = (
            prefix_shingles.join(shingle_groups, "shingle")
            .groupBy("set_id", "doc_id", "size", "home")
            .agg(F.expr(max_match_size_sql))
        )
        members = self._settle(
            assignments.selectExpr(
                "*",
                "size <= largest_partner AS is_hub",
                f"explode({size_classes_sql}) AS size_class",
            )
        )
        release(shingle_groups)
        group_stats = members.groupBy(*CANDIDATE_GROUP_KEYS).agg(
            *named_exprs(
                n_sets="count(*)", smallest_hub="min(size) FILTER (WHERE is_hub)"
            )
        )
        eligible_groups = self._settle(
            group_stats.filter("n_sets > 1 AND smallest_hub IS NOT NULL")
        )
        capacity_sql = f"greatest(2, least({SLICE_SETS}, shiftright({SHINGLES_PER_SLICE}L, int(2 * size_class))))"
        return self._settle(
            members.join(eligible_groups, CANDIDATE_GROUP_KEYS)
            .filter("largest_partner >= smallest_hub")
            .selectExpr("*", "doc_id AS label", f"{capacity_sql} AS capacity")
            .selectExpr("*", "ceil(n_sets / capacity) AS n_slices")
        )

    def _crowded(self) -> DataFrame:
        return self.members.filter("n_slices > 1")

    def _packed_tiles(self) -> DataFrame:
        """Hash-partition each size class's small groups, unsplit, into as many tiles as their sets require."""
        small_group_members = self.members.filter("n_slices = 1")
        tiles_needed = dict(
            small_group_members.groupBy("size_class")
            .agg(F.expr("sum(1 / capacity)"))
            .collect()
        )
        tile_counts_sql = ", ".join(
            str(math.ceil(tiles_needed.get(size_class, 1)))
            for size_class in range(max([0, *tiles_needed]) + 1)
        )
        return _assign_tiles(
            small_group_members,
            f"pmod(xxhash64(home), get(array({tile_counts_sql}), int(size_class)))",
        )

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles so that any two sets in a group share one, unless both are ``in_core`` or neither is a hub.

        Those two flags are the bits of a set's ``kind``. Each slice holds a single kind, equal to its index modulo 4.
        """
        members = members.selectExpr("*", "2 * int(in_core) + int(NOT is_hub) AS kind")
        slice_counts_sql = ", ".join(
            f"int(ceil(count_if(kind = {kind}) / max(capacity)))" for kind in range(4)
        )
        slice_counts = self._settle(
            members.groupBy(*CANDIDATE_GROUP_KEYS).agg(
                *named_exprs(slices_of_kind=f"array({slice_counts_sql})")
            )
        )
        paired_slices_sql = "(n, other) -> transform(array_repeat(0, if((kind & other) = 0, n, 0)), (_, i) -> other + 4L * i)"
        replicated_members = members.join(
            slice_counts, CANDIDATE_GROUP_KEYS
        ).selectExpr(
            "*",
            "kind + 4 * pmod(xxhash64(set_id), slices_of_kind[kind]) AS slice",
            f"explode(flatten(transform(slices_of_kind, {paired_slices_sql}))) AS other",
        )
        return _assign_tiles(
            replicated_members, "home, least(slice, other), greatest(slice, other)"
        )

    def _search(self, tiles: DataFrame, only_spanning: bool) -> DataFrame:
        threshold = self.threshold
        tile_members = tiles.groupBy("tile", "set_id", "label").agg(
            F.min("home").alias("home")
        )
        members_with_shingles = tile_members.join(
            self.sets.select("set_id", "size", "shared"), "set_id"
        )
        return group_without_coalescing(
            members_with_shingles.drop("set_id"), "tile"
        ).applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold, only_spanning),
            "a bigint, b bigint",
        )


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return every row with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Documents are matched by :class:`JaccardJoin`. Both output columns are null for rows with a null id, and duplicate
    rows get identical results. The output columns overwrite existing columns of the same name; all other columns are
    preserved.
    """
    with scratch_scope(docs.sparkSession) as retain:
        join = JaccardJoin(docs, threshold, shingle_words, block_bytes)
        labelled = join.profiles.join(
            join.components(), F.expr("doc_id = node"), "left"
        )
        results = retain(
            materialize_stage(
                labelled.select("doc_id", "text_key", "size", "component"),
                like=join.profiles,
            )
        )

    def build_output_columns(result: Column) -> Column:
        doc_id = F.col("doc_id").cast("bigint")
        n_shingles = F.when(doc_id.isNotNull(), F.coalesce(result["size"], F.lit(0)))
        return F.struct(
            n_shingles.alias("n_shingles"),
            F.coalesce(result["component"], doc_id).alias("component_id"),
        )

    return join_document_results(docs, results, build_output_columns)


def _size_class_sql(size: str) -> str:
    """Build SQL that computes the smallest ``c`` with ``size < 4 ** c``."""
    return f"(length(bin({size})) + 1) div 2"


def _assign_tiles(members: DataFrame, tile_key: str) -> DataFrame:
    return members.selectExpr(
        "set_id", "label", "home", f"xxhash64(size_class, {tile_key}) AS tile"
    )


def _extract_shingles(width: int, block: pa.Table) -> Features:
    """Return the distinct shingles of each document, sorted by hash."""
    texts = TextBuffer(pc.ascii_lower(block["text"]))
    words = texts.words()
    n_words = np.diff(words.bounds)
    # Zero-pad texts that are shorter than one shingle.
    padded_bounds = lengths_to_offsets(np.maximum(n_words, width))
    padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
    padded_hashes[ranges(padded_bounds[:-1], n_words)] = texts.hashes(
        words.starts, words.ends
    )
    n_shingles = np.maximum(n_words - width + 1, np.sign(n_words))
    return Features(
        *unique_per_row(
            window_hashes(padded_hashes, width)[ranges(padded_bounds[:-1], n_shingles)],
            n_shingles,
        )
    )


def _build_set_profiles(
    threshold: Fraction, block: pa.Table, shingles: Features, answer: FeatureCounts
) -> pa.Table:
    """Return each document's set size and, if it can have a match, its shared shingles ordered rarest first.

    The first ``n_rare`` shared shingles are the set's prefix. Any two similar sets have overlapping prefixes.
    """
    row_indices = shingles.details
    sizes = np.bincount(row_indices, minlength=len(block))
    is_shared = answer.counts > 1
    n_shared = np.bincount(row_indices[is_shared], minlength=len(block))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    can_match = (sizes > 0) & (n_shared >= min_overlap)

    shared_indices = np.flatnonzero(is_shared & can_match[row_indices])
    shared_indices = shared_indices[
        np.argsort(
            row_indices[shared_indices] << 16 | answer.counts[shared_indices],
            kind="stable",
        )
    ]
    set_ids = [
        (
            hashlib.blake2b(shingles.hashes[start:end], digest_size=16).digest()
            if is_candidate
            else None
        )
        for is_candidate, (start, end) in zip(
            can_match, pairwise(lengths_to_offsets(sizes).tolist())
        )
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_key": block["text_key"],
            "size": sizes,
            "set_id": pa.array(set_ids, pa.binary()),
            "shared": ragged_array(
                n_shared * can_match,
                pa.array(shingles.hashes[shared_indices].view(np.int64)),
            ),
            "n_rare": ((n_shared - min_overlap + 1) * can_match).astype(np.int32),
        }
    )


def _find_tile_edges(
    tile: pa.Table, threshold: Fraction, only_spanning: bool
) -> pa.Table:
    """Return the similarity edges between different labels in a tile.

    With ``only_spanning``, return just enough edges to produce the same connected components.
    """
    tile = tile.sort_by([("home", "ascending"), ("label", "ascending")])
    labels = tile["label"].to_numpy()
    left, right = find_similar_pairs(
        tile["shared"].combine_chunks(), tile["size"].to_numpy(), labels, threshold
    )
    if only_spanning:
        labels, nodes = np.unique(labels, return_inverse=True)
        roots = local_components(len(labels), nodes[left], nodes[right])
        right = np.flatnonzero(roots != np.arange(len(labels)))
        left = roots[right]
    return pa.table(
        {
            "a": np.minimum(labels[left], labels[right]),
            "b": np.maximum(labels[left], labels[right]),
        }
    )
