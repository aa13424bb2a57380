"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Every stage takes the session, the previous stage's output, and the input table directory. All stages except the last
return only the columns of ``documents``. Empty input produces empty output at every stage, and texts are never
truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.llm.bpe import Vocabulary, build_corpus_tokenizer
from fairfold.llm.corpus import materialize_stage
from fairfold.llm.jaccard_join import group_near_duplicates
from fairfold.llm.jobs import DOCUMENTS
from fairfold.llm.language_id import fit_language_models, identify_languages
from fairfold.llm.mixing import mix_sources
from fairfold.llm.suffix_dedup import remove_repeated_bytes
from fairfold.sources.scratch import release

COLUMNS = list(DOCUMENTS.columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents and filter out documents that match no language.

    Rows whose text is null or has no letters are dropped. Nulls in other columns and duplicate rows are kept.
    """
    docs = docs.select(COLUMNS)
    return (
        identify_languages(docs, fit_language_models(docs))
        .filter("NOT rejected")
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Texts without words form singleton groups. Among rows with the same id, the first in sort order is kept. Rows with
    a null id cannot be compared, so only their exact duplicates are removed.
    """
    deduped_df = (
        group_near_duplicates(docs.select(COLUMNS))
        .filter("doc_id <=> component_id")
        .select(COLUMNS)
    )
    # Check the ids first to avoid shuffling the texts again when there are no duplicate ids.
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduped_df
    dedup_keys = F.col("doc_id"), F.when(
        F.isnull("doc_id"), F.xxhash64(F.to_json(F.struct(COLUMNS)))
    )
    return (
        deduped_df.groupBy(*dedup_keys)
        .agg(F.min(F.struct(COLUMNS)).alias("first"))
        .select("first.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in an earlier document, and recompute ``n_chars``.

    Only whole characters are removed. Every row is kept, even if its text becomes empty. Null texts stay null, rows
    with the same id are not deduplicated against each other, and rows with a null id keep their text.
    """
    cleaned_df = remove_repeated_bytes(docs.select(COLUMNS), whole_characters=True)
    text = F.when(F.isnotnull("text"), F.col("kept").cast("string"))
    return cleaned_df.withColumns(
        {"text": text, "n_chars": F.length(text).cast("bigint")}
    ).select(COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to weight each source by the square root of its character count, then shuffle them.

    Upsampled copies keep their ``doc_id``. Null is treated as a separate source, and duplicate rows are all counted.
    """
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and ``n_tokens`` for every row, including duplicates. Null or empty texts have no tokens."""
    docs = docs.select(COLUMNS)
    encoded_df = build_corpus_tokenizer(docs, Vocabulary.load()).encode(docs)
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared scratch directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_stage(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs
