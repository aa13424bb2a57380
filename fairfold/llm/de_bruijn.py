"""Remove word sequences that already occur in an earlier document, using a compacted de Bruijn graph.

Every window of ``k`` words is an edge from the node of its first ``k - 1`` words to the node of its last ``k - 1``,
so a document is a walk through the graph.

1. Count document frequencies to find the edges that occur in several documents. Only those enter the graph, and each
   consecutive run of them in a document is a *walk*. Walks are also split at landmark nodes, selected by hash, so
   near-duplicates consist mostly of identical walks.
2. A node is a *junction* unless all walks enter and leave it by the same edges. Joining the junctions to the distinct
   walks splits them into *unitigs*: non-branching paths that any document overlapping them contains in full.
3. A unitig's *source* is its first occurrence in the corpus. Unitigs that are adjacent both in a walk and at their
   source are merged into one span, whose words are then verified against the source.
"""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs
from fairfold.llm.arrays import (
    unique_per_row,
    mix64,
    ranges,
    lengths_to_row_indices,
    runs,
)
from fairfold.llm.census import FeatureCounts, Features, map_with_feature_counts
from fairfold.llm.corpus import BLOCK_BYTES, Blocks, digest, materialize_stage
from fairfold.llm.spans import SPANS_TYPE, Span, remove_spans, outside
from fairfold.llm.texts import TextBuffer, window_hashes
from fairfold.sources.scratch import release

LANDMARK_SPACING = 64
WORDS = "split(phrase, ' ') AS words"


def remove_repeated_words(
    docs: DataFrame, k: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove each word covered by ``k`` consecutive words that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization; windows are matched against the original
    input. Every row is returned with ``n_words``, ``kept`` (the remaining words, joined by one space) and ``removed``
    (maximal half-open spans of word indices).

    Null or blank text has no words, and long texts are never truncated. Rows with the same id are not deduplicated
    against each other, so duplicate rows get identical results. Rows with a null id have nothing removed and cause no
    removals. Empty input returns no rows. The output columns overwrite existing columns of the same name; all other
    columns are preserved.
    """
    return remove_spans(
        docs,
        find_repeated_spans(docs, k, block_bytes),
        _cut,
        f"n_words bigint, kept string, removed {SPANS_TYPE}",
    )


def find_repeated_spans(
    docs: DataFrame, k: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the verified duplicate spans that :func:`remove_repeated_words` removes. Spans may overlap.

    Words ``start`` up to ``end`` of document ``doc_id`` match those from ``source_start`` in ``source_doc_id``.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    schema = "doc_id bigint, text_key bigint, start int, phrase string"
    extracted_walks = map_with_feature_counts(
        Blocks.of(docs, block_bytes),
        partial(_extract_edges, k),
        partial(_extract_walks, k),
        schema,
        _distinct_edges_per_document,
    )
    occurrences = materialize_stage(
        extracted_walks.selectExpr("*", f"{digest('phrase')} AS walk")
    )
    walk_aggs = named_exprs(
        origin="min(struct(doc_id, start))",
        last_doc="max(doc_id)",
        phrase="first(phrase)",
    )
    walks = materialize_stage(occurrences.groupBy("walk").agg(*walk_aggs))
    unitigs = _split_into_unitigs(walks, k)
    sources = materialize_stage(
        unitigs.groupBy("first_edge", "path_hash").agg(
            F.expr(
                "min(struct(origin.doc_id, origin.start + skip AS start, walk, skip)) AS source"
            )
        )
    )
    repeated_unitigs = unitigs.join(sources, ["first_edge", "path_hash"]).filter(
        "source.doc_id < last_doc"
    )
    verified_spans = _verify_spans(_merge_adjacent_unitigs(repeated_unitigs, k), walks)
    spans = materialize_stage(
        occurrences.drop("phrase")
        .join(verified_spans, "walk")
        .filter("source.doc_id < doc_id")
        .selectExpr(
            "doc_id",
            "text_key",
            "start + skip AS start",
            "start + skip + n_words AS end",
            "source.doc_id AS source_doc_id",
            "source.start AS source_start",
        )
    )
    release(occurrences, walks, unitigs, sources)
    return spans


def _extract_edges(k: int, block: pa.Table) -> Features:
    texts = TextBuffer(block["text"])
    words = texts.words()
    word_hashes = texts.hashes(words.starts, words.ends)
    n_edges = np.maximum(np.diff(words.bounds) - k + 1, 0)
    edge_starts = ranges(words.bounds[:-1], n_edges)
    prefix_hashes = window_hashes(word_hashes, k - 1)[edge_starts]
    starts_at_landmark = prefix_hashes % LANDMARK_SPACING == 0
    return Features(
        mix64(prefix_hashes) + word_hashes[edge_starts + k - 1],
        (texts, words, n_edges, edge_starts, starts_at_landmark),
    )


def _distinct_edges_per_document(edges: Features) -> np.ndarray:
    _, _, n_edges, *_ = edges.details
    return unique_per_row(edges.hashes, n_edges)[0]


def _extract_walks(
    k: int, block: pa.Table, edges: Features, answer: FeatureCounts
) -> pa.Table:
    texts, words, n_edges, first_words, starts_at_landmark = edges.details
    repeated_edges = np.flatnonzero(answer.counts > 1)
    first_words = first_words[repeated_edges]
    run_starts, run_lengths = runs(
        first_words - np.arange(len(first_words)),
        np.cumsum(starts_at_landmark[repeated_edges]),
    )
    row_indices = lengths_to_row_indices(n_edges)[repeated_edges[run_starts]]
    first_words = first_words[run_starts]
    passages = texts.take(
        words.starts[first_words], words.ends[first_words + run_lengths + k - 2]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"].take(row_indices),
            "text_key": block["text_key"].take(row_indices),
            "start": (first_words - words.bounds[row_indices]).astype(np.int32),
            "phrase": pa.array(
                [_join_words(passage.split()) for passage in passages], pa.string()
            ),
        }
    )


def _split_into_unitigs(walks: DataFrame, k: int) -> DataFrame:
    """Split the distinct walks at junctions. Each unitig has ``n_edges`` edges, from offset ``skip`` in its walk."""
    tokenized_walks = walks.selectExpr("walk", WORDS).selectExpr(
        "*", f"size(words) - {k - 1} AS length"
    )
    node_occurrences = tokenized_walks.selectExpr(
        "*", "explode(sequence(0, length)) AS skip"
    ).selectExpr(
        "walk",
        "skip",
        "length",
        f"xxhash64(slice(words, skip + 1, {k - 1})) AS node",
        f"xxhash64(coalesce(get(words, skip - 1), ''), coalesce(get(words, skip + {k - 1}), '')) AS way_through",
    )
    nodes = node_occurrences.groupBy("node").agg(
        F.expr("min(way_through) != max(way_through) AS branches")
    )
    junctions = materialize_stage(nodes.filter("branches").select("node"))
    split_points = (
        node_occurrences.filter("skip > 0 AND skip < length")
        .join(junctions, "node", "left_semi")
        .groupBy("walk")
        .agg(F.expr("sort_array(collect_list(skip)) AS cuts"))
    )
    unitig_bounds_sql = "arrays_zip(array_prepend(cuts, 0), array_append(cuts, length))"
    unitigs = materialize_stage(
        walks.join(split_points, "walk", "left")
        .selectExpr(
            "walk", "origin", "last_doc", WORDS, "coalesce(cuts, array()) AS cuts"
        )
        .selectExpr("*", f"size(words) - {k - 1} AS length")
        .selectExpr(
            "walk",
            "origin",
            "last_doc",
            "words",
            f"inline({unitig_bounds_sql}) AS (skip, stop)",
        )
        .selectExpr(
            "walk",
            "origin",
            "last_doc",
            "skip",
            "stop - skip AS n_edges",
            f"xxhash64(slice(words, skip + 1, {k})) AS first_edge",
            f"xxhash64(stop - skip, slice(words, skip + 1, stop - skip + {k - 1})) AS path_hash",
        )
    )
    release(junctions)
    return unitigs


def _merge_adjacent_unitigs(unitigs: DataFrame, k: int) -> DataFrame:
    """Merge consecutive unitigs of a walk that are also adjacent at their source.

    A walk is never longer than one document, which bounds the size of each window partition.
    """
    window_sql = "OVER (PARTITION BY walk ORDER BY skip)"
    is_adjacent_sql = f"diagonal <=> lag(diagonal) {window_sql} AND skip <=> lag(skip + n_edges) {window_sql}"
    return (
        unitigs.selectExpr(
            "walk",
            "skip",
            "n_edges",
            "source",
            "struct(source.walk, source.skip - skip) AS diagonal",
        )
        .selectExpr("*", f"int(NOT ({is_adjacent_sql})) AS breaks")
        .selectExpr("*", f"sum(breaks) {window_sql} AS span_no")
        .groupBy("walk", "span_no")
        .agg(
            F.min("skip").alias("skip"),
            F.min("source").alias("source"),
            F.expr(f"int(sum(n_edges)) + {k - 1} AS n_words"),
        )
    )


def _verify_spans(spans: DataFrame, walks: DataFrame) -> DataFrame:
    """Keep only the spans whose words match their source, so that a hash collision cannot remove text."""
    columns = "walk", "skip", "n_words", "source"
    is_own_source_sql = "source.walk = walk AND source.skip = skip"
    source_phrases = walks.selectExpr("walk AS source_walk", "phrase AS source_phrase")
    spans_with_source = (
        spans.join(walks.select("walk", "phrase"), "walk")
        .selectExpr(
            *columns,
            f"if({is_own_source_sql}, NULL, {_subphrase_sql('phrase', 'skip')}) AS excerpt",
        )
        .join(source_phrases, F.expr("source.walk = source_walk"))
    )
    return spans_with_source.filter(
        f"excerpt IS NULL OR excerpt = {_subphrase_sql('source_phrase', 'source.skip')}"
    ).select(*columns)


def _subphrase_sql(phrase_col: str, offset_col: str) -> str:
    return f"substring_index(substring_index({phrase_col}, ' ', {offset_col} + n_words), ' ', -n_words)"


def _join_words(words: list[bytes]) -> str:
    return b" ".join(words).decode(errors="replace")


def _cut(text: bytes, spans: list[Span]) -> tuple[int, str, list[Span]]:
    words = text.split()
    return (
        len(words),
        _join_words(list(chain(*outside(words, spans))) if spans else words),
        spans,
    )
