"""Jobs that apply the LLM data operators to full tables. Defaults are the production parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairfold.llm.bpe import Vocabulary, build_corpus_tokenizer, build_vocab_tokenizer
from fairfold.llm.collision_search import find_nearest_neighbours
from fairfold.llm.de_bruijn import remove_repeated_words
from fairfold.llm.hard_negatives import mine_hard_negatives
from fairfold.llm.jaccard_join import group_near_duplicates
from fairfold.llm.language_id import fit_language_models, identify_languages
from fairfold.llm.main_text import extract_main_text
from fairfold.llm.mixing import mix_sources, compute_sampling_rates
from fairfold.llm.periodic_runs import collapse_periodic_runs
from fairfold.llm.perplexity import score_texts
from fairfold.llm.pitman_yor import DISCOUNTS, fit_pitman_yor
from fairfold.llm.projection_forest import group_near_duplicate_vectors
from fairfold.llm.suffix_dedup import remove_repeated_bytes
from fairfold.llm.training_shards import write_training_shards
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.sources.tables import WEB_PAGES, Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
)
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>"}, key=("vec_id",)
)
N_REMOVED_SQL = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``threshold``."""
    return group_near_duplicates(
        DOCUMENTS.read(spark, data_dir, "text"), threshold, shingle_words
    ).drop("text")


def repeated_bytes(
    spark: SparkSession, data_dir: str, *, min_length: int = 50
) -> DataFrame:
    """Remove spans of at least ``min_length`` bytes found in an earlier document and report per-document stats."""
    return remove_repeated_bytes(
        DOCUMENTS.read(spark, data_dir, "text"), min_length
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        N_REMOVED_SQL,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str, *, k: int = 13) -> DataFrame:
    """Remove sequences of ``k`` consecutive words found in an earlier document and report per-document stats."""
    deduplicated = remove_repeated_words(DOCUMENTS.read(spark, data_dir, "text"), k)
    return deduplicated.selectExpr(
        "doc_id", "n_words", N_REMOVED_SQL, "sha2(kept, 256) AS kept_sha256"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Search all vectors for the ``k`` nearest cosine neighbours of each vector whose id is divisible by 50."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k, recall
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.95
) -> DataFrame:
    """Group vectors with a cosine similarity of at least ``threshold`` and mark the first in each group as kept."""
    return group_near_duplicate_vectors(EMBEDDINGS.read(spark, data_dir), threshold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    held_out_sql = "nvl(crc32(string(doc_id)) % 3 = 1, false) AS held_out"
    docs = DOCUMENTS.read(spark, data_dir, "text", "lang").selectExpr("*", held_out_sql)
    predictions = identify_languages(
        docs, fit_language_models(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def document_perplexities(
    spark: SparkSession,
    data_dir: str,
    *,
    discounts: Sequence[float] = DISCOUNTS,
    burn_in: int = 2,
    n_samples: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each document with a word n-gram model of order ``len(discounts)``.

    A fifth of the documents are marked ``held_out`` and excluded from training.
    """
    held_out_sql = "nvl(crc32(string(doc_id)) % 5 = 1, false) AS held_out"
    docs = DOCUMENTS.read(spark, data_dir, "text").selectExpr("*", held_out_sql)
    model = fit_pitman_yor(
        docs.filter("NOT held_out"),
        discounts,
        burn_in=burn_in,
        n_samples=n_samples,
        seed=seed,
    )
    count_cols = "n_tokens", "n_known", f"{model.lexicon.n_tokens}L AS train_tokens"
    return score_texts(docs, model).selectExpr(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, *, min_repeats: int = 4, min_length: int = 6
) -> DataFrame:
    """Report runs of consecutively repeated word sequences in each document."""
    return periodic_run_report(
        DOCUMENTS.read(spark, data_dir, "text"), min_repeats, min_length
    )


def periodic_run_report(
    docs: DataFrame, min_repeats: int = 4, min_length: int = 6
) -> DataFrame:
    """Return each document's run count, most repeated run (first on ties), and hashes of the full results."""
    has_more_repeats = "run.length * best.period > best.length * run.period"
    run_lines_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        collapse_periodic_runs(docs.select("doc_id", "text"), min_repeats, min_length)
        .selectExpr(
            "*",
            f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best)) AS top",
        )
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "top.*",
            "1000 * top.length div top.period AS exponent_milli",
            f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, *, n_positives: int = 5, n_negatives: int = 3
) -> DataFrame:
    """Mine training triplets from all vectors, using labelled vectors whose id is divisible by 50 as anchors."""
    vectors = EMBEDDINGS.read(spark, data_dir, "embedding", "label")
    return mine_hard_negatives(
        vectors, vectors.filter("vec_id % 50 = 0"), n_positives, n_negatives
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(WEB_PAGES.read(spark, data_dir))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    temperature: float = 2.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample the corpus into a shuffled mix of the same size, upweighting small sources.

    Each source's weight is its character count raised to the power ``1 / temperature``.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    return mix_sources(
        docs, compute_sampling_rates(docs, temperature=temperature), seed
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return hashes of its token ids and decoded text."""
    docs = DOCUMENTS.read(spark, data_dir, "text")
    encoded = build_corpus_tokenizer(docs, Vocabulary.load(tokenizer_file)).encode(
        docs, round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the corpus as binary shards of token sequences in training order, and return their index."""
    docs = DOCUMENTS.read(spark, data_dir, "text")
    tokenizer = build_vocab_tokenizer(spark, Vocabulary.load(tokenizer_file))
    return write_training_shards(
        docs, tokenizer, output_dir, sequence_length, seed=seed
    ).index()


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        document_languages,
        near_duplicate_groups,
        repeated_bytes,
        repeated_words,
        periodic_runs,
        document_perplexities,
        embedding_duplicates,
        embedding_neighbours,
        hard_negatives,
        source_mix,
        token_round_trip,
        training_shards,
    )
}
