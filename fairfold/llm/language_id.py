"""Language identification using one character language model per language.

The models are stored in a DataFrame and broadcast in size-bounded *shards*. There is usually only one shard. Otherwise,
the texts are scanned once per shard and their scores are accumulated across passes. A model can span several shards:
each symbol's probability depends only on the unigrams and on the n-grams with the same second-to-last symbol, so models
are partitioned into *slices* by that symbol.
"""

import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal, named_exprs
from fairfold.llm.arrays import lengths_to_offsets, batch_slices
from fairfold.llm.corpus import (
    materialize_stage,
    unique_column_name,
    with_struct_fields,
)
from fairfold.llm.kneser_ney import (
    NGRAM_ORDER,
    BATCH_BYTES,
    SYMBOL_BITS,
    Alphabet,
    CharacterModel,
    alphabet,
    count_ngrams,
    estimate_discounted_probs,
    collect_models,
    extract_char_ngrams,
)
from fairfold.operators.batches import list_array, to_matrix, spread
from fairfold.operators.lookup import collect_bounded
from fairfold.sources.scratch import release

UNDETERMINED = "und"
MAX_TEXTS = 20_000
# Maximum n-grams per shard (about 100 MB), exceeded only when a single slice is larger.
PART_NGRAMS = 2**21
N_SLICES = 64
CALIBRATION_FOLDS = 10
# Length in symbols at which sampling noise in the cross-entropy equals the variation between long texts.
SHORT_TEXT_LENGTH = 200
PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols bigint, rejected boolean"
SLICE_NO_SQL = (
    f"model * {N_SLICES} + (shiftrightunsigned(ngram, {SYMBOL_BITS}) & {N_SLICES - 1})"
)


@dataclass(frozen=True)
class LanguageModels:
    """Fitted language models and their rejection thresholds.

    ``shares`` holds the discounted probabilities of all models, with model ids indexing into ``languages``. ``parts``
    holds the slice range of each shard. ``usual_bits`` is each language's median cross-entropy, and ``tolerances`` is
    how far a long text may exceed it before being rejected.
    """

    languages: list[str]
    shares: DataFrame
    parts: list[range]
    usual_bits: np.ndarray
    tolerances: np.ndarray

    def broadcast(self, slices: range) -> Broadcast:
        model_filter = f"model BETWEEN {slices.start // N_SLICES} AND {(slices.stop - 1) // N_SLICES}"
        shard_probs = self.shares.filter(
            f"{model_filter} AND (order = 1 OR {SLICE_NO_SQL} BETWEEN {slices.start} AND {slices.stop - 1})"
        )
        shard = _ModelShard(
            alphabet(), len(self.languages), slices, collect_models(shard_probs)
        )
        return self.shares.sparkSession.sparkContext.broadcast(cloudpickle.dumps(shard))


@dataclass(frozen=True)
class _ModelShard:
    letters: Alphabet
    n_languages: int
    slices: range
    models: Mapping[int, CharacterModel]

    def measure(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Add this shard's bits to each text's per-language totals (initially null); yield totals and symbol counts."""
        for texts, totals in batches:
            for rows in batch_slices(
                np.asarray(pc.binary_length(texts).fill_null(0)), BATCH_BYTES
            ):
                ngrams, n_symbols = extract_char_ngrams(texts[rows], self.letters)
                bits = (
                    np.zeros((len(n_symbols), self.n_languages))
                    if totals.null_count
                    else to_matrix(totals[rows]).copy()
                )
                encoded = pa.array(ngrams).dictionary_encode()
                scored_rows = np.flatnonzero(n_symbols)
                unique_ngrams = encoded.dictionary.to_numpy()
                codes = encoded.indices.to_numpy().astype(np.int64)
                for model_id, model in self.models.items():
                    slice_ids = (
                        model_id * N_SLICES + (unique_ngrams >> SYMBOL_BITS) % N_SLICES
                    )
                    costs = model.bits(unique_ngrams) * (
                        (slice_ids >= self.slices.start)
                        & (slice_ids < self.slices.stop)
                    )
                    bits[scored_rows, model_id] += np.add.reduceat(
                        costs[codes], lengths_to_offsets(n_symbols)[scored_rows]
                    )
                yield bits, n_symbols


def fit_language_models(
    labelled_docs: DataFrame,
    reject_rate: float = 0.001,
    margin_bits: float = 0.5,
    max_texts: int | None = MAX_TEXTS,
    max_ngrams: int | None = None,
) -> LanguageModels:
    """Fit one model per language on the full ``text`` of rows with a non-null ``lang``. Rows are not deduplicated.

    Languages with more than ``max_texts`` distinct texts are downsampled by hash to about that many; None disables
    sampling. Each model keeps all n-grams of its texts unless limited by ``max_ngrams``. The language list is collected
    to the driver, so at most 100,000 languages are supported.

    For calibration, trial models are fitted with a tenth of the texts held out, then evaluated on that holdout set. A
    language's tolerance is the value that rejects ``reject_rate`` of its texts, plus ``margin_bits``. A language with
    no held-out texts never rejects. If no labelled text contains a letter, no models are fitted.
    """
    rows = labelled_docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).na.drop()
    rows = rows.selectExpr(
        "*", f"shiftrightunsigned(xxhash64(text), 11) / {2**53} AS draw"
    )
    lang_stats = rows.groupBy("lang").agg(
        *named_exprs(n_texts="count(DISTINCT draw)", first_draw="min(draw)")
    )
    lang_stats = sorted(collect_bounded(lang_stats, "languages"))
    languages = [row.lang for row in lang_stats]
    sample_cutoffs = [
        max((max_texts or n) / n, min_draw) for _, n, min_draw in lang_stats
    ]
    rows = rows.withColumn(
        "number",
        (
            F.array_position(nested_literal(languages, "array<string>"), F.col("lang"))
            - 1
        ).cast("int"),
    )
    rows = rows.filter(
        F.col("draw")
        <= F.get(nested_literal(sample_cutoffs, "array<double>"), "number")
    )
    is_train = F.expr(f"pmod(xxhash64(text), {CALIBRATION_FOLDS}) != 0")

    # For language n, part 2n + 1 is the training split and part 2n is the holdout split.
    # The trial model (2n + 1) uses only the training split, and the final model (2n) uses both.
    counts = count_ngrams(
        rows.select((2 * F.col("number") + is_train.cast("int")).alias("part"), "text")
    )
    probs = estimate_discounted_probs(
        counts.selectExpr("*", "explode(sequence(part & -2, part)) AS model"),
        max_ngrams,
    )
    slice_sizes = (
        probs.groupBy(*named_exprs(slice_no=SLICE_NO_SQL))
        .count()
        .toArrow()
        .sort_by("slice_no")
    )
    slice_ids, n_ngrams = (column.to_numpy() for column in slice_sizes.columns)

    def build_uncalibrated_models(trial: int) -> LanguageModels:
        slice_mask = slice_ids // N_SLICES % 2 == trial
        lang_ids, positions = np.unique(
            slice_ids[slice_mask] // N_SLICES // 2, return_inverse=True
        )
        new_model_id = (
            F.array_position(
                nested_literal(lang_ids.tolist(), "array<bigint>"),
                F.expr("model div 2"),
            )
            - 1
        )
        model_probs = probs.filter(f"model % 2 = {trial}").withColumn(
            "model", new_model_id
        )
        new_slice_ids = (
            positions * N_SLICES + slice_ids[slice_mask] % N_SLICES
        ).tolist()
        starts = [
            new_slice_ids[shard.start]
            for shard in batch_slices(n_ngrams[slice_mask], PART_NGRAMS)
        ]
        shard_ranges = [
            range(*bounds)
            for bounds in pairwise([0, *starts[1:], len(lang_ids) * N_SLICES])
        ]
        default_calibration = np.zeros(len(lang_ids)), np.full(len(lang_ids), np.inf)
        return LanguageModels(
            [languages[lang_id] for lang_id in lang_ids],
            model_probs,
            shard_ranges,
            *default_calibration,
        )

    final_models = build_uncalibrated_models(trial=0)
    holdout_predictions = identify_languages(
        rows.filter(~is_train), build_uncalibrated_models(trial=1)
    )
    medians, excess_quantiles = _calibrate(holdout_predictions, reject_rate)
    return replace(
        final_models,
        usual_bits=np.array(
            [medians.get(lang, 0.0) for lang in final_models.languages]
        ),
        tolerances=np.array(
            [
                excess_quantiles.get(lang, np.inf) + margin_bits
                for lang in final_models.languages
            ]
        ),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each row's language as the one with the lowest per-symbol cross-entropy over its full ``text``.

    Adds ``lang_pred``; ``score``, that language's probability among the fitted languages; ``cross_entropy`` in bits;
    ``n_symbols``; and ``rejected``, which is true if even the best language exceeds its calibrated threshold. Existing
    columns with these names are replaced, and all others are preserved. Ties are broken alphabetically by language.

    Null texts and texts with no letters are labelled ``und`` with score 0 and are rejected. If no models were fitted,
    all other texts are also ``und`` but are not rejected. Predictions depend only on the text, so duplicate rows get
    identical results. Empty input returns no rows.
    """
    rows = spread(docs)
    text = F.col("text").cast("string")
    bits_col = unique_column_name(docs, "_bits")
    rows = rows.withColumn(bits_col, F.lit(None).cast("array<double>"))
    for shard in map(models.broadcast, models.parts[:-1]):

        @F.arrow_udf("array<double>")
        def accumulate_bits(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            return (
                list_array(bits)
                for bits, _ in pickle.loads(shard.value).measure(batches)
            )

        previous_rows = rows
        rows = materialize_stage(
            rows.withColumn(bits_col, accumulate_bits(text, bits_col))
        )
        release(previous_rows)
        shard.destroy()

    last_shard = models.broadcast(models.parts[-1])
    calibration = (models.languages, models.usual_bits, models.tolerances)

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return (
            _build_predictions(*totals, *calibration)
            for totals in pickle.loads(last_shard.value).measure(batches)
        )

    return with_struct_fields(rows, predict(text, bits_col)).drop(bits_col)


def _build_predictions(
    bits: np.ndarray,
    n_symbols: np.ndarray,
    languages: list[str],
    usual_bits: np.ndarray,
    tolerances: np.ndarray,
) -> pa.StructArray:
    """Build the ``PREDICTION_SCHEMA`` fields from each text's total bits per language."""
    predicted_ids = np.full(len(bits), len(languages))
    scores = np.zeros(len(bits))
    entropies = np.full(len(bits), np.nan)
    rejected = n_symbols == 0
    scored_rows = np.flatnonzero(n_symbols)
    if languages and len(scored_rows):
        bits = bits[scored_rows].T
        predicted_ids[scored_rows] = best = bits.argmin(axis=0)
        entropies[scored_rows] = bits.min(axis=0) / n_symbols[scored_rows]
        # Each symbol appears in NGRAM_ORDER n-grams, so use that as the softmax temperature.
        scores[scored_rows] = 1 / np.exp2((bits.min(axis=0) - bits) / NGRAM_ORDER).sum(
            axis=0
        )
        thresholds = usual_bits[best] + tolerances[best] * np.sqrt(
            1 + SHORT_TEXT_LENGTH / n_symbols[scored_rows]
        )
        rejected[scored_rows] = entropies[scored_rows] > thresholds
    predictions = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(predicted_ids),
        "score": scores,
        "cross_entropy": pa.array(entropies, mask=np.isnan(entropies)),
        "n_symbols": n_symbols,
        "rejected": rejected,
    }
    return pa.record_batch(predictions).to_struct_array()


def _calibrate(
    predictions: DataFrame, reject_rate: float
) -> tuple[dict[str, float], dict[str, float]]:
    """Compute per-language calibration statistics from correctly classified texts.

    Returns the median cross-entropy and the ``1 - reject_rate`` quantile of the length-adjusted excess over it.
    """
    materialized = materialize_stage(predictions.drop("text"))
    correct_by_lang = materialized.filter(
        "lang = lang_pred AND cross_entropy IS NOT NULL"
    ).groupBy("lang")
    medians = dict(
        correct_by_lang.agg(F.percentile_approx("cross_entropy", 0.5)).collect()
    )
    median_map = F.create_map(
        *(F.lit(item) for pair in medians.items() for item in pair)
    ).cast("map<string, double>")
    excess = (F.col("cross_entropy") - median_map[F.col("lang")]) / F.sqrt(
        1 + SHORT_TEXT_LENGTH / F.col("n_symbols")
    )
    quantiles = dict(
        correct_by_lang.agg(F.percentile_approx(excess, 1 - reject_rate)).collect()
    )
    release(materialized)
    return medians, quantiles
