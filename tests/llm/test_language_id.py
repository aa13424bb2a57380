import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fairfold.llm import language_id
from fairfold.llm.kneser_ney import (
    DISCOUNT,
    alphabet,
    count_ngrams,
    estimate_discounted_probs,
    collect_models,
    extract_char_ngrams,
)
from fairfold.llm.language_id import fit_language_models, identify_languages
from tests.llm.corpora import with_conflicting_columns

# Two synthetic languages that share the same alphabet.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ak", "ol", "im", "ut", "kl"]}


def random_sentence(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def reference_probability(ngram_counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    counts = (
        ngram_counts
        if len(ngram) == 4
        else Counter(
            longer[1:] for longer in {g[-len(ngram) - 1 :] for g in ngram_counts}
        )
    )
    successor_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    backoff_prob = reference_probability(ngram_counts, ngram[1:])
    if not successor_counts:
        return backoff_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def extract_ngrams(text: str) -> list[str]:
    return [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]


def test_probabilities_match_reference_kneser_ney_and_sum_to_one(spark):
    texts = spark.createDataFrame(
        [(0, "Abra,  cadabra 語語!"), (0, "barbara 7 abc")], "part int, text string"
    )
    counts = count_ngrams(texts).withColumnRenamed("part", "model")
    model, pruned_model = (
        collect_models(estimate_discounted_probs(counts, max_ngrams))[0]
        for max_ngrams in (1000, 25)
    )
    train_counts = Counter(
        extract_ngrams("abra cadabra 語語") + extract_ngrams("barbara abc")
    )
    ngrams, _ = extract_char_ngrams(pa.array(["cabra z語語 ab"]), alphabet())
    expected = [
        -math.log2(reference_probability(train_counts, ngram))
        for ngram in extract_ngrams("cabra z語語 ab")
    ]
    assert model.bits(ngrams) == pytest.approx(expected)
    continuations = ngrams[4] >> 16 << 16 | np.arange(2**16, dtype=np.uint64)
    assert [
        np.exp2(-lm.bits(continuations)).sum() for lm in (model, pruned_model)
    ] == pytest.approx([1, 1])


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark):
    rng = random.Random(0)
    rows = [
        (random_sentence(rng, lang, rng.randint(5, 80)), lang)
        for lang in SYLLABLES
        for _ in range(300)
    ]
    invalid_rows = [(None, "aa"), ("kalo", None), ("123", "digits")]
    models = fit_language_models(
        spark.createDataFrame([*rows[::2], *invalid_rows], "text string, lang string")
    )
    assert models.languages == ["aa", "bb"]

    held_out_rows = [*rows[1::2], rows[1], (random_sentence(rng, "bb", 500_000), "bb")]
    foreign_rows = [
        ("Съешь же ещё этих мягких булок", "foreign"),
        ("".join(rng.choices("aklomitu ", k=600)), "foreign"),
    ]
    non_alphabetic_rows = [(text, "und") for text in (None, "", " 12 + 3 ", "́")]
    docs = spark.createDataFrame(
        [*held_out_rows, *foreign_rows, *non_alphabetic_rows],
        "text string, lang string",
    )
    predictions = (
        identify_languages(with_conflicting_columns(docs), models)
        .drop("text")
        .collect()
    )
    assert len(predictions) == len(held_out_rows) + 6
    for row in predictions:
        assert row.rejected == (row.lang not in SYLLABLES)
        assert (
            row.lang_pred in SYLLABLES
            if row.lang == "foreign"
            else row.lang_pred == row.lang
        )
        assert row.score == 0 if row.lang == "und" else 0.5 <= row.score <= 1


def test_handles_ties_and_empty_training_data(spark):
    docs = spark.createDataFrame(
        [("same text", "zz"), ("same text", "cc")], "text string, lang string"
    )
    assert identify_languages(docs, fit_language_models(docs)).select(
        "lang_pred", "score"
    ).first() == ("cc", 0.5)
    empty_models = fit_language_models(docs.filter("false"))
    assert identify_languages(docs, empty_models).select(
        "lang_pred", "rejected"
    ).first() == ("und", False)
    assert identify_languages(docs.filter("false"), empty_models).collect() == []


def test_ngram_limit_applies_per_language(spark):
    def get_model_sizes(rows: list[tuple[str, str]], **options) -> set[int]:
        fitted = fit_language_models(
            spark.createDataFrame(rows, "text string, lang string"), **options
        )
        models = collect_models(fitted.shares).values()
        return {
            sum(len(costs) - 1 for _, costs, _, _ in model.levels) for model in models
        }

    text = random_sentence(random.Random(1), "aa", 200)
    padded = f"   {text} "
    rows = [(text, lang) for lang in "abcde"]
    n_ngrams = len(
        {
            padded[end - order : end]
            for end in range(4, len(padded) + 1)
            for order in range(1, 5)
        }
    )
    assert (
        get_model_sizes(rows)
        == get_model_sizes(rows, max_ngrams=n_ngrams)
        == {n_ngrams}
    )


@pytest.mark.parametrize("part_ngrams", [10**6, 150])
def test_predictions_match_reference_classifier_regardless_of_model_partitioning(
    spark, monkeypatch, part_ngrams
):
    monkeypatch.setattr(language_id, "PART_NGRAMS", part_ngrams)
    rng = random.Random(2)
    rows = [
        (random_sentence(rng, lang, 20), lang) for lang in SYLLABLES for _ in range(40)
    ]
    models = fit_language_models(
        spark.createDataFrame(rows, "text string, lang string")
    )
    assert (len(models.parts) > 2) == (part_ngrams == 150)

    train_counts = [
        Counter(
            ngram
            for text, label in rows
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in SYLLABLES
    ]
    texts = [
        "k",
        "kl",
        "mil",
        "qqq zzz " * 9 + "q",
        *(random_sentence(rng, lang, 3) for lang in SYLLABLES),
    ]
    predictions_df = identify_languages(
        spark.createDataFrame(
            [(text, "mine") for text in texts], "text string, _bits string"
        ),
        models,
    )
    predictions = predictions_df.collect()
    assert {row.rejected for row in predictions} == {True, False} and {
        row["_bits"] for row in predictions
    } == {"mine"}
    for row in predictions:
        bits = np.array(
            [
                sum(
                    -math.log2(reference_probability(counts, ngram))
                    for ngram in extract_ngrams(row.text)
                )
                for counts in train_counts
            ]
        )
        best, n_symbols = bits.argmin(), len(row.text) + 1
        threshold = models.usual_bits[best] + models.tolerances[best] * math.sqrt(
            1 + 200 / n_symbols
        )
        assert (row.lang_pred, row.rejected) == (
            list(SYLLABLES)[best],
            bits[best] / n_symbols > threshold,
        )
        assert row.cross_entropy == pytest.approx(bits[best] / n_symbols)
        assert row.score == pytest.approx(
            2 ** (-bits[best] / 4) / np.sum(2 ** (-bits / 4))
        )


def test_downsamples_training_texts_per_language_with_many_languages(spark):
    rows = [(chr(0x4E00 + i) * 3, f"l{i}") for i in range(201)]
    skewed_rows = [(f"{'a' * (i % 50 + 1)} {i}", "big") for i in range(2000)] + rows[
        :1
    ] * 500
    models = fit_language_models(
        spark.createDataFrame(rows + skewed_rows, "text string, lang string"),
        max_texts=100,
    )
    first_ngram = int.from_bytes("   a".encode("utf-16-be"))
    assert (
        70
        < models.shares.filter(f"model = 0 AND ngram = {first_ngram}").first()["count"]
        < 130
    )
    predictions_df = identify_languages(
        spark.createDataFrame(rows, "text string, lang string"), models
    )
    assert predictions_df.filter("lang_pred = lang").count() == 201
