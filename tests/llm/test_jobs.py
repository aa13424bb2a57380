"""Tests for the jobs and pipeline on the sample tables, and for the pipeline stages on edge-case rows."""

import hashlib
import html
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from fairfold.jobs import get_equivalent_sql
from fairfold.llm import jobs
from fairfold.llm.corpus import materialize_stage
from tests.llm.corpora import (
    duplicate_window_masks,
    random_words,
    smallest_reachable,
    mask_to_spans,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_pandas_table, records

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize("job", [jobs.near_duplicate_groups, jobs.repeated_words])
def test_job_matches_equivalent_sql(spark, duck, data_dir, job):
    result_df = job(spark, data_dir)
    expected = duck.sql(get_equivalent_sql(job))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_repeated_bytes_matches_brute_force(spark, small_data_dir):
    docs = [
        (doc["doc_id"], doc["text"].encode())
        for doc in records(small_data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(bytes(b for b, is_duplicate in zip(text, mask) if not is_duplicate)),
        )
        for (doc_id, text), mask in zip(docs, duplicate_window_masks(docs, 50))
    ]
    assert_same_rows(jobs.repeated_bytes(spark, small_data_dir), expected)


def test_token_digests_match_library_tokenizer(spark, data_dir, library_tokenizer):
    encoded = [
        (doc, library_tokenizer.encode(doc["text"]).ids)
        for doc in records(data_dir, "documents")
    ]
    expected = [
        (doc["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(doc["text"]))
        for doc, ids in encoded
    ]
    assert_same_rows(jobs.token_round_trip(spark, data_dir), expected)


def test_detects_language_of_held_out_documents(spark, data_dir):
    predictions = (
        jobs.document_languages(spark, data_dir)
        .toPandas()
        .merge(read_pandas_table(data_dir, "documents"))
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (
        np.mean((predictions.lang_pred == predictions.lang)[predictions.held_out])
        > 0.97
        and predictions.rejected.mean() < 0.02
    )


def test_page_texts_extracts_article_content(spark, data_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in records(data_dir, "pages")
    ]
    assert_same_rows(
        jobs.page_texts(spark, data_dir), [(*row, len(row[-1])) for row in expected]
    )


def test_embedding_neighbours_meets_recall_target(spark, data_dir):
    vectors = read_pandas_table(data_dir, "embeddings").set_index("vec_id").embedding
    unit_vectors = np.stack(vectors) / np.linalg.norm(
        np.stack(vectors), axis=1, keepdims=True
    )
    neighbours = jobs.embedding_neighbours(spark, data_dir).collect()
    assert len(neighbours) == 5 * np.sum(vectors.index % 50 == 0)
    assert (
        np.mean(
            [
                row.vec_id
                in vectors.index[np.argsort(-unit_vectors @ vectors[row.query_id])[:6]]
                for row in neighbours
            ]
        )
        > 0.9
    )


def test_each_pipeline_stage_transforms_input_with_edge_cases(spark, library_tokenizer):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, 200)) for _ in range(80)] + [
        " ".join(random_words(rng, 40_000))
    ]
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 2}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    unlabelled = [
        None,
        "",
        "1 2 3",
        "Съешь же ещё этих булок " * 9,
        texts[1] + " ta",
        "Rimo|" + texts[2][:300] + "|sa",
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(unlabelled, start=100)
    ]
    rows += [rows[0], *[(None, texts[3], "xx", None, 1)] * 2]

    docs_df = spark.createDataFrame(rows, SCHEMA)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_stage(stage(spark, with_conflicting_columns(docs_df), ""))
        outputs.append(docs_df.collect())
    language_filtered, deduplicated, spans_removed, mixed, encoded = outputs
    assert all(
        output[0].__fields__ == corpus_pipeline.COLUMNS for output in outputs[:-1]
    )
    assert {row[0] for row in rows} - {row.doc_id for row in language_filtered} == {
        100,
        101,
        102,
        103,
    }
    assert sorted(str(row.doc_id) for row in deduplicated) == sorted(
        map(str, [*range(81), 105, None])
    )
    assert [tuple(row) for row in spans_removed if row.text not in texts] == [
        (105, "Rimo||sa", None, None, 8)
    ]
    assert set(mixed) < set(spans_removed) and len(set(mixed)) < len(mixed)
    expected = [(row.doc_id, library_tokenizer.encode(row.text).ids) for row in mixed]
    assert_same_rows([(row.doc_id, row.token_ids) for row in encoded], expected)


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_source_mix_weights_sources_by_square_root_of_size(spark, data_dir):
    docs = read_pandas_table(data_dir, "documents")
    mixed = jobs.source_mix(spark, data_dir).toPandas()
    sizes = docs.text.str.len().groupby(docs.source).sum()
    expected = (
        docs.source.value_counts() * sizes.sum() / np.sqrt(sizes) / np.sqrt(sizes).sum()
    )
    assert (
        mixed.source.value_counts().sub(expected, fill_value=0).abs()
        < 4 * np.sqrt(expected)
    ).all()
    assert (
        len(mixed.merge(docs)) == len(mixed)
        and mixed.shuffle_key.is_monotonic_increasing
    )


def test_embedding_duplicates_matches_brute_force(spark, data_dir):
    vectors = read_pandas_table(data_dir, "embeddings")
    points = np.stack(vectors.embedding).astype(float)
    ids = vectors.vec_id.to_numpy()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    components = smallest_reachable(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    expected = [
        (
            vec_id,
            int(neighbour_mask.sum()),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id, neighbour_mask in zip(ids.tolist(), adjacency)
    ]
    assert_same_rows(jobs.embedding_duplicates(spark, data_dir), expected)


def test_pipeline_tokenizes_deduplicated_input_texts(
    spark, small_data_dir, library_tokenizer
):
    texts = {doc["doc_id"]: doc["text"] for doc in records(small_data_dir, "documents")}
    encoded = corpus_pipeline.run(spark, small_data_dir).collect()
    decoded_texts = {
        row.doc_id: library_tokenizer.decode(row.token_ids) for row in encoded
    }
    assert (
        0.3 * len(texts)
        < len({texts[doc_id] for doc_id in decoded_texts})
        == len(decoded_texts)
        < len(encoded)
    )
    for doc_id, text in decoded_texts.items():
        original_chars = iter(texts[doc_id])
        assert all(char in original_chars for char in text)
