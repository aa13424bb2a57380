import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from fairfold.llm import jobs
from fairfold.llm.menus import HotContexts, DishIndex
from fairfold.llm.parcels import iter_messages, pack, unpack
from fairfold.llm.perplexity import score_texts
from fairfold.llm.pitman_yor import DISCOUNTS, PitmanYorModel, fit_pitman_yor
from fairfold.llm.restaurants import Prior, sample_table_counts, log_stirling_numbers
from fairfold.llm.word_ids import FIRST_WORD_ID, START
from fairfold.sources.results import publish
from tests.llm.corpora import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support import assert_same_rows, records

END_TOKEN = " end"


def tokenize_text(text: str | None) -> list[str]:
    return [
        *(
            word.decode()
            for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        ),
        END_TOKEN,
    ]


def trigrams(tokens: list, start_token: object = " start") -> list[tuple]:
    """Return each token followed by its two preceding tokens, nearest first."""
    return list(
        zip(tokens, [start_token, *tokens], [start_token, start_token, *tokens])
    )


class ReferenceGibbsSampler:
    """Collapsed Gibbs sampler for the Chinese restaurant franchise. Reseats customers one by one and tracks table sizes."""

    def __init__(self, ngrams: list[tuple], n_words: int):
        self.grams = ngrams
        self.base = 1 / (n_words + 1)
        self.rng = random.Random(0)
        self.tables = defaultdict(list)
        self.n_customers = Counter()
        self.n_tables = Counter()
        for ngram in ngrams:
            self.seat(ngram)

    def new_table_weight(self, ngram: tuple) -> float:
        return (1 + DISCOUNTS[len(ngram) - 1] * self.n_tables[ngram[1:]]) * self.chance(
            ngram[:-1]
        )

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return self.base
        discounted_count = sum(
            size - DISCOUNTS[len(ngram) - 1] for size in self.tables[ngram]
        )
        return (discounted_count + self.new_table_weight(ngram)) / (
            1 + self.n_customers[ngram[1:]]
        )

    def seat(self, ngram: tuple) -> None:
        sizes = self.tables[ngram]
        weights = [
            *(size - DISCOUNTS[len(ngram) - 1] for size in sizes),
            self.new_table_weight(ngram),
        ]
        (table,) = self.rng.choices(range(len(weights)), weights)
        self.n_customers[ngram[1:]] += 1
        if table < len(sizes):
            sizes[table] += 1
            return
        sizes.append(1)
        self.n_tables[ngram[1:]] += 1
        if ngram[:-1]:
            self.seat(ngram[:-1])

    def remove(self, ngram: tuple) -> None:
        sizes = self.tables[ngram]
        (table,) = self.rng.choices(range(len(sizes)), sizes)
        self.n_customers[ngram[1:]] -= 1
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            self.n_tables[ngram[1:]] -= 1
            if ngram[:-1]:
                self.remove(ngram[:-1])

    def mean_chances(self, query_ngrams: list[tuple], n_sweeps: int) -> np.ndarray:
        samples = []
        for _ in range(n_sweeps):
            for ngram in self.grams:
                self.remove(ngram)
                self.seat(ngram)
            samples.append(list(map(self.chance, query_ngrams)))
        return np.mean(samples[n_sweeps // 3 :], axis=0)


def make_markov_texts(rng: random.Random, n_texts: int, n_words: int) -> list[str]:
    """Generate synthetic texts in which about half of the words are determined by the previous word."""
    texts = []
    for _ in range(n_texts):
        word_ids = [0]
        for _ in range(rng.randint(1, 2 * n_words)):
            word_ids.append(
                (7 * word_ids[-1] + 1) % 30
                if rng.random() < 0.5
                else int(30 ** rng.random())
            )
        texts.append(" ".join(f"w{word_id}" for word_id in word_ids))
    return texts


def expected_unigram_row(tokens: list[str], counts: Counter) -> tuple:
    total = counts.total() + 0.5 * (len(counts) + 1)
    base_score = math.fsum(
        math.log10((counts[token] + 0.5) / total) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), base_score


@settings(deadline=None)
@given(
    st.lists(
        arrays(
            st.sampled_from(["i8", "u8", "i1", "f4"]),
            array_shapes(max_dims=2, min_side=0),
        ),
        max_size=3,
    )
)
def test_pack_unpack_round_trip(input_arrays):
    def to_comparable(array_list: list[np.ndarray]) -> list[tuple]:
        return [(array.dtype, array.shape, array.tobytes()) for array in array_list]

    assert to_comparable(unpack(pack(input_arrays))) == to_comparable(input_arrays)


def test_stirling_numbers_sum_seating_arrangement_weights():
    # Three customers can be partitioned into one table (one way), two tables (three ways) or three tables (one way).
    assert np.exp(log_stirling_numbers(0.75, 3)[3]) == pytest.approx(
        [0, 0.25 * 1.25, 3 * 0.25, 1]
    )


@pytest.mark.parametrize("discount", [0.3, 0.9])
@pytest.mark.parametrize("customers", [2, 7, 256, 257, 1500])
def test_sampled_table_counts_match_conditional_distribution(customers, discount):
    log_stirling = log_stirling_numbers(discount, customers)[-1]
    table_counts = np.arange(customers + 1)
    for weight in (1e-9, 0.3, 5, 100, 1e4):
        log_weights = log_stirling + table_counts * math.log(weight)
        exact_cdf = np.cumsum(np.exp(log_weights - np.logaddexp.reduce(log_weights)))
        samples = sample_table_counts(
            np.random.default_rng(0),
            np.full(4000, customers),
            np.full(4000, weight),
            discount,
        )
        assert 1 <= samples.min() and samples.max() <= customers
        distance = np.abs(
            np.cumsum(np.bincount(samples, minlength=customers + 1)) / 4000 - exact_cdf
        ).sum()
        assert distance < 0.03 * samples.mean()


def test_blocked_gibbs_predictions_match_reference_sampler():
    texts = [tokenize_text(text) for text in make_markov_texts(random.Random(0), 20, 8)]
    word_ids = {
        word: FIRST_WORD_ID + rank
        for rank, word in enumerate(sorted({word for text in texts for word in text}))
    }
    train_ngrams = [
        ngram
        for text in texts + texts[:3] * 4
        for ngram in trigrams([word_ids[word] for word in text], START)
    ]
    query_ngrams = sorted(
        {
            *train_ngrams,
            *(
                (word, *ngram[1:])
                for ngram in train_ngrams[:20]
                for word in word_ids.values()
            ),
        }
    )

    ngrams, counts = np.unique(train_ngrams, axis=0, return_counts=True)
    no_hot_contexts = HotContexts(np.zeros(0, np.uint64), np.zeros(0, int))
    dish_index = DishIndex(no_hot_contexts, ngrams.T.copy(), counts)
    prior = Prior(DISCOUNTS, 1.0, 1 / (len(word_ids) + 1))
    seating = dish_index.franchise.at_single_tables()
    rng = np.random.default_rng(0)
    samples = []
    for _ in range(2400):
        seating = dish_index.franchise.reseated(
            prior, dish_index.franchise.draw(prior, seating, prior.base, rng), rng
        )
        samples.append((seating, dish_index.franchise.totals(seating)))
    dish_index.refine(
        prior,
        samples,
        np.array(query_ngrams).T.copy(),
        probs := np.full((len(samples), len(query_ngrams)), prior.base),
    )
    mean_probs = probs.mean(axis=0)

    errors = np.abs(
        mean_probs
        / ReferenceGibbsSampler(train_ngrams, len(word_ids)).mean_chances(
            query_ngrams, len(samples)
        )
        - 1
    )
    assert errors.mean() < 0.03 and errors.max() < 0.15


@pytest.fixture(scope="module")
def training():
    """Return skewed training texts: one word accounts for a third of the tokens, and one text is duplicated."""
    texts = make_markov_texts(random.Random(1), 150, 10)
    return [*texts, *texts[:1] * 12, "la " * 900, None, "", "W1 É\x0bé\xa0x"]


@pytest.fixture(scope="module")
def model(spark, training):
    docs = with_conflicting_columns(
        spark.createDataFrame([(None, text) for text in training], DOCUMENT_SCHEMA)
    )
    return fit_pitman_yor(docs, burn_in=3, n_samples=4, shard_tokens=200)


def test_sharded_model_scores_match_reference_sampler(spark, training, model):
    assert model.layout.n_buckets > 2 and set(model.layout.crowded.depths) == {0, 1, 2}
    texts = [
        *make_markov_texts(random.Random(2), 30, 20),
        *training[:9],
        None,
        "",
        "never seen w1",
        "w1 é É",
        "w3 w9 " * 2000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "text AS tag", "7 AS scores")
    actual = score_texts(docs, model).collect()
    assert Counter((row.doc_id, row.tag) for row in actual) == Counter(rows)
    assert {(row.block, row.scores) for row in actual} == {("mine", 7)}
    assert len({(row.tag, row.score) for row in actual}) == len(set(texts))

    counts = Counter(token for text in training for token in tokenize_text(text))
    query_ngrams = sorted(
        {ngram for text in texts for ngram in trigrams(tokenize_text(text))}
    )
    sampler = ReferenceGibbsSampler(
        [ngram for text in training for ngram in trigrams(tokenize_text(text))],
        len(counts),
    )
    log_probs = dict(
        zip(query_ngrams, np.log10(sampler.mean_chances(query_ngrams, 60)))
    )
    errors = []
    for row in actual:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected_unigram_row(tokenize_text(row.tag), counts)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        errors.append(
            row.score
            / sum(log_probs[ngram] for ngram in trigrams(tokenize_text(row.tag)))
            - 1
        )
    assert abs(np.mean(errors)) < 0.015 and np.max(np.abs(errors)) < 0.1


def test_child_table_counts_sum_to_parent_customer_counts_in_every_sample(model):
    def iter_dish_counts(df):
        messages = {
            tuple(message[:3]): message.arrays
            for message in iter_messages(df.toArrow())
        }
        for shard_id in {shard_id for shard_id, *_ in messages}:
            dish_index = DishIndex(
                model.layout.crowded, *messages[shard_id, 0, "grams"]
            )
            for sweep, dish in product(range(4, 8), dish_index.own):
                ngram, dish_no = (
                    dish_index.grams[
                        : dish_index.depths[dish] + 1, dish_index.rows[dish]
                    ],
                    dish_index.dish_nos[dish],
                )
                counts = (
                    (1, 1)
                    if dish_no < 0
                    else [
                        values[dish_no]
                        for values in messages[shard_id, sweep, "seating"]
                    ]
                )
                yield (sweep, *ngram.tolist()), counts

    dish_counts = [*iter_dish_counts(model.branches), *iter_dish_counts(model.trunk)]
    counts_by_dish = dict(dish_counts)
    child_table_counts = Counter()
    assert len(counts_by_dish) == len(dish_counts)
    for dish, (customers, tables) in dish_counts:
        assert 1 <= tables <= customers
        child_table_counts[dish[:-1]] += tables
    assert all(
        customers == child_table_counts[dish]
        for dish, (customers, _) in dish_counts
        if len(dish) < 4
    )
    assert (
        sum(customers for dish, (customers, _) in dish_counts if len(dish) == 4)
        == 4 * model.lexicon.n_tokens
    )
    assert len({tuple(totals.tables) for totals in model.totals}) == 4


def test_reloaded_model_gives_identical_scores_regardless_of_partitioning(
    spark, model, tmp_path
):
    docs = spark.createDataFrame(
        [(text,) for text in make_markov_texts(random.Random(3), 12, 10)], "text string"
    )
    with publish(spark, "model", str(tmp_path)) as run:
        model.save(run)
    assert_same_rows(
        score_texts(docs.repartition(7), PitmanYorModel.load(run)),
        score_texts(docs, model),
        tolerance=0,
    )


def test_handles_empty_input_and_rejects_invalid_discounts(spark):
    docs = spark.createDataFrame([(1, "two words")], DOCUMENT_SCHEMA)
    empty_model = fit_pitman_yor(docs.filter("false"), burn_in=0, n_samples=1)
    assert_same_rows(score_texts(docs, empty_model), [(1, 3, 0, 0.0, 0.0, 1.0)])
    assert score_texts(docs.filter("false"), empty_model).collect() == []
    with pytest.raises(ValueError, match="discount"):
        fit_pitman_yor(docs, discounts=(0.5, 1.0))


def test_job_outperforms_unigram_baseline_on_sample_data(spark, data_dir):
    docs = {
        doc["doc_id"]: tokenize_text(doc["text"])
        for doc in records(data_dir, "documents")
    }
    held_out_ids = {doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    counts = Counter(
        token for doc_id in docs.keys() - held_out_ids for token in docs[doc_id]
    )
    scored_df = jobs.document_perplexities(spark, data_dir)
    assert_same_rows(
        scored_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (
                doc_id,
                doc_id in held_out_ids,
                counts.total(),
                *expected_unigram_row(tokens, counts),
            )
            for doc_id, tokens in docs.items()
        ],
    )
    assert all(
        score > base_score
        for _, score, base_score in scored_df.groupBy("held_out")
        .sum("score", "base_score")
        .collect()
    )
