"""Test the Gibbs sampler against enumerated seating arrangements, and check the language model's invariants."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airtime.llm.franchise import ChineseRestaurantFranchise, PitmanYorPrior
from airtime.llm.language_model import fit_language_model, score_texts
from airtime.llm.parcels import BucketReader
from airtime.llm.seating import sample_table_counts, log_stirling
from airtime.llm.words import string_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    tokenize_lowercase,
    generate_prose,
)

PRIOR = PitmanYorPrior(burn_in=2, samples=2)


def generate_markov_text(seed: int, num_words: int) -> str:
    """Generate text from a Markov chain over 40 words, each with three possible successors."""
    rng = random.Random(seed)
    states = itertools.accumulate(
        range(num_words), lambda state, _: (7 * state + rng.randrange(3)) % 40
    )
    return " ".join(f"W{state}" for state in states)


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(1, 20_000),
    *(generate_markov_text(n, 60) for n in range(300)),
    generate_markov_text(0, 60),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, TRAINING_TEXTS), PRIOR, cell_bytes=20_000
    )


def deserialize_rows(message_type, df) -> list[dict]:
    return message_type.open(row.payload for row in df.collect()).to_pylist()


def test_sampled_table_counts_match_enumerated_distribution():
    discount, new_table_weight, seatings = 0.7, 0.9, [((1,), 1.0)]
    for _ in range(4):
        existing_table_seatings = [
            (
                (*sizes[:table], size + 1, *sizes[table + 1 :]),
                weight * (size - discount),
            )
            for sizes, weight in seatings
            for table, size in enumerate(sizes)
        ]
        seatings = existing_table_seatings + [
            ((*sizes, 1), weight * new_table_weight) for sizes, weight in seatings
        ]
    weights = np.bincount(
        [len(sizes) for sizes, _ in seatings], [weight for _, weight in seatings]
    )
    samples = sample_table_counts(
        np.full(400_000, 5),
        np.full(400_000, new_table_weight),
        discount,
        np.random.default_rng(0),
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.004
    )


@pytest.mark.parametrize("pull", [0.01, 3, 100, 5000, 1e7])
def test_large_count_sampling_approximates_exact_distribution(pull):
    table_counts = np.arange(1, 2001)
    log_weights = log_stirling(2000, 0.8)[2000, 1:] + table_counts * math.log(pull)
    exact_probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = exact_probs @ table_counts
    samples = sample_table_counts(
        np.full(20_000, 2000), np.full(20_000, pull), 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.05)
    assert samples.std() == pytest.approx(
        math.sqrt(exact_probs @ (table_counts - mean) ** 2), rel=0.1
    )


def test_gibbs_sampler_matches_exact_posterior_on_small_corpus():
    prior = PitmanYorPrior(discount=0.5, strength=5.0, root_strength=30.0, samples=1)
    text = "a b " * 6 + "a a a a c b c b c"
    bigrams = Counter(itertools.pairwise(["", *text.split(), ""]))
    stirling = log_stirling(max(bigrams.values()), prior.discount)

    def log_weight(seating: tuple[int, ...]) -> float:
        table_counts = Counter(dict(zip(bigrams, seating)))
        context_tables, word_tables = (
            Counter(bigram[pos] for bigram in table_counts.elements()) for pos in (0, 1)
        )
        return (
            sum(stirling[bigrams[bigram], table_counts[bigram]] for bigram in bigrams)
            + sum(
                math.log(prior.strength + prior.discount * n)
                for count in context_tables.values()
                for n in range(count)
            )
            + sum(
                math.lgamma(count - prior.root_discount)
                for count in word_tables.values()
            )
            - math.lgamma(prior.root_strength + word_tables.total())
        )

    def make_reader(*batches: pa.RecordBatch) -> BucketReader:
        return BucketReader(
            0, (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        )

    franchise = ChineseRestaurantFranchise(prior, side=1)
    samples = []
    count_batches = list(
        franchise.sum_pairs(
            make_reader(*franchise.count_pairs([pa.record_batch({"text": [text]})]))
        )
    )
    singleton_counts, seats = list(franchise.lone_tallies(count_batches)), list(
        franchise.first_seats(count_batches)
    )
    for sweep in range(1200):
        word_draws = franchise.draw_words(
            sweep, make_reader(*singleton_counts, *franchise.seat_tallies(seats))
        )
        seats = list(franchise.reseat(sweep, make_reader(*word_draws, *seats)))
        samples.append(
            sum(
                count - 1
                for count in make_reader(*seats)
                .read(franchise.seats)["tables0"]
                .to_pylist()
            )
        )

    seatings = list(
        itertools.product(*(range(1, count + 1) for count in bigrams.values()))
    )
    weights = np.bincount(
        np.sum(seatings, axis=1) - len(bigrams), np.exp([*map(log_weight, seatings)])
    )
    assert np.bincount(samples, minlength=len(weights)) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.04
    )


def test_sampler_state_is_consistent_with_bigram_counts(model):
    bigrams = Counter(
        bigram
        for text in TRAINING_TEXTS
        for bigram in itertools.pairwise(["", *tokenize_lowercase(text), ""])
    )
    seats = {
        (row["context"], row["word"]): row
        for row in deserialize_rows(model.franchise.seats, model.seats)
    }
    assert {bigram: row["count"] for bigram, row in seats.items()} == {
        bigram: n for bigram, n in bigrams.items() if n > 1
    }
    assert all(1 <= row["tables0"] <= row["count"] for row in seats.values())
    assert any(row["tables0"] != row["tables1"] for row in seats.values())


def test_scores_match_averaged_predictive_probabilities(spark, model):
    bigrams = Counter(
        bigram
        for text in TRAINING_TEXTS
        for bigram in itertools.pairwise(["", *tokenize_lowercase(text), ""])
    )
    unigrams = Counter(word for _, word in bigrams.elements())
    seats = {
        (row["context"], row["word"]): row
        for row in deserialize_rows(model.franchise.seats, model.seats)
    }

    def make_predictor(sample_col: str):
        table_counts = Counter(
            {
                bigram: seats[bigram][sample_col] if bigram in seats else 1
                for bigram in bigrams
            }
        )
        context_tables, word_tables = (
            Counter(bigram[pos] for bigram in table_counts.elements()) for pos in (0, 1)
        )

        def predict(context: str, word: str) -> float:
            oov_weight = PRIOR.root_strength + PRIOR.root_discount * len(unigrams)
            weight = (
                word_tables[word] - PRIOR.root_discount
                if word in unigrams
                else oov_weight
            )
            backoff_mass = (
                (PRIOR.strength + PRIOR.discount * context_tables[context])
                * weight
                / (PRIOR.root_strength + word_tables.total())
            )
            discounted_count = (
                bigrams[context, word] - PRIOR.discount * table_counts[context, word]
            )
            return (discounted_count + backoff_mass) / (
                PRIOR.strength + unigrams[context]
            )

        assert sum(
            predict("w7", word) for word in [*unigrams, "unknown"]
        ) == pytest.approx(1)
        return predict

    predictors = make_predictor("tables0"), make_predictor("tables1")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_markov_text(999, 200),
        generate_prose(2, 200),
        "never seen w1 W8",
    ]
    for row, text in zip(
        collect_sorted_by_id(score_texts(documents(spark, texts), model)),
        texts,
        strict=True,
    ):
        tokens = [*tokenize_lowercase(text), ""]
        text_bigrams = itertools.pairwise(["", *tokens])
        assert row.score == pytest.approx(
            sum(
                math.log10(np.mean([p(*bigram) for p in predictors]))
                for bigram in text_bigrams
            )
        )
        smoothed_total = unigrams.total() + 0.5 * (len(unigrams) + 1)
        assert row.base_score == pytest.approx(
            sum(
                math.log10((unigrams[token] + 0.5) / smoothed_total) for token in tokens
            )
        )
        num_known = sum(token in unigrams for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            num_known,
            unigrams.total(),
        )


def test_held_out_perplexity_is_close_to_source_perplexity(spark, model):
    held_out_text = generate_markov_text(1000, 600)
    held_out_row, reversed_row = collect_sorted_by_id(
        score_texts(
            documents(
                spark, [held_out_text, " ".join(reversed(held_out_text.split()))]
            ),
            model,
        )
    )
    assert 2.9 < held_out_row.perplexity < 3.3 and reversed_row.perplexity > 100


def test_scoring_hashes_each_word_once(spark, model, monkeypatch):
    hash_count = spark.sparkContext.accumulator(0)

    def string_hashes_spy(words: pa.Array) -> np.ndarray:
        hash_count.add(words.to_pylist().count("w7"))
        return string_hashes(words)

    monkeypatch.setattr("airtime.llm.franchise.string_hashes", string_hashes_spy)
    assert score_texts(documents(spark, ["w1 w7 w9 W7"]), model).first().n_known == 5
    assert hash_count.value == 1


def test_stirling_numbers_are_not_recomputed_per_cell(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def log_stirling_spy(limit: int, discount: float) -> np.ndarray:
        call_count.add(1)
        return log_stirling(limit, discount)

    monkeypatch.setattr("airtime.llm.seating.log_stirling", log_stirling_spy)
    assert (
        fit_language_model(
            documents(spark, ["a b a b a"]), PitmanYorPrior(burn_in=0, samples=1)
        ).vocabulary_size
        == 3
    )
    assert call_count.value == 0


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = fit_language_model(
        documents(spark, []), PitmanYorPrior(burn_in=0, samples=1)
    )
    row = score_texts(documents(spark, ["a b"]), empty_model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )
