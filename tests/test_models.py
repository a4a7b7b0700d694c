"""Tests for model accuracy on held-out data and for target leakage."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from airtime.models.clusters import cluster_channels
from airtime.models.forecast import forecast_mentions
from airtime.models.lda import fit_topic_mixtures
from airtime.models.terms import suggest_terms
from airtime.models.themes import compute_country_topics
from airtime.models.video_scores import ON_TOPIC, VideoScorer, backtest
from airtime.plans.agendas import channel_agendas
from airtime.plans.channels import with_terms
from airtime.plans.copies import get_current_segments
from airtime.plans.feeds import video_metadata
from airtime.queries import models
from airtime.queries.support import TRAINING_END
from airtime.schemas import CHANNELS, COUNTRIES, SILVER, STATE, VIDEO_RESOURCES, Table
from airtime.sources.scratch import materialize
from airtime.sources.tables import DataFolder
from tests.builders import (
    make_channel,
    copy,
    countries,
    day,
    hour,
    make_resource,
    read_stored_rows,
)
from tests.comparison import query_sql_rows, query_sql_table, values

MENTIONS = Table(
    "mentions",
    {"channel_id": "string", "pais": "string", "day": "date", "mencoes": "bigint"},
)
LABELS = Table("labels", {"video_id": "string", "passes": "boolean"})


def gate_labels(folder: str) -> dict[str, bool]:
    return {
        row["video_id"]: row["passes"] for row in query_sql_rows(folder, "topic_gate")
    }


def caption_labels(folder: str) -> dict[str, bool]:
    requested = (
        row
        for row in read_stored_rows(folder, STATE)
        if row["status"] in ("INGESTED", "FAILED")
    )
    return {
        row["video_id"]: (row["status"], row["error"]) == ("FAILED", "sem legenda")
        for row in requested
    }


def labels_and_scores(
    spark, folder: str, query, get_labels
) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and scores, asserting that each held-out video has its true label and a valid probability."""
    predictions = values(query(spark, folder))
    dated_videos = (
        row for row in query_sql_rows(folder, "video_metadata") if row["published_at"]
    )
    holdout_ids = {
        row["video_id"] for row in dated_videos if row["published_at"] >= TRAINING_END
    }
    assert [row[:2] for row in predictions] == sorted(
        item for item in get_labels(folder).items() if item[0] in holdout_ids
    )
    _, labels, scores = map(np.array, zip(*predictions))
    assert ((scores >= 0) & (scores <= 1)).all()
    return labels, scores


@pytest.mark.parametrize(
    ("query", "labels_of", "least_area"),
    [
        (models.gate_prediction, gate_labels, 0.70),
        (models.caption_failure_prediction, caption_labels, 0.62),
    ],
)
def test_scores_cover_edge_cases_and_meet_minimum_holdout_auc(
    spark, odd_dir, large_dir, query, labels_of, least_area
):
    labels_and_scores(spark, odd_dir, query, labels_of)
    labels, scores = labels_and_scores(spark, large_dir, query, labels_of)
    assert (
        np.sign(scores[labels, None] - scores[~labels]).mean() + 1
    ) / 2 >= least_area


def test_scores_ignore_holdout_labels_and_match_after_model_reload(spark, tmp_path):
    titles = {f"v{i}": "Guerra" if i % 2 else "Receita" for i in range(40)}
    resources = [
        make_resource(video_id, i, title=title)
        for i, (video_id, title) in enumerate(titles.items())
    ]
    metadata = video_metadata(
        VIDEO_RESOURCES.of(
            spark, [*resources, make_resource("odd", 99, "unseen", title=None)]
        )
    )

    def score_holdout(holdout_label: bool) -> list[float]:
        label_by_id = {
            video_id: i % 2 == 1 if i < 38 else holdout_label
            for i, video_id in enumerate([*titles, "odd"])
        }
        labels = LABELS.of(
            spark, [dict(zip(LABELS.columns, item)) for item in label_by_id.items()]
        )
        predictions = backtest(
            metadata, labels, ON_TOPIC, hour(38), str(tmp_path / str(holdout_label))
        )
        return [score for _, score in values(predictions, "video_id", "score")]

    untitled_score, recipe_score, war_score = score_holdout(True)
    assert 0 < recipe_score < untitled_score < war_score < 1
    assert score_holdout(False) == pytest.approx(
        [untitled_score, recipe_score, war_score], abs=1e-12
    )
    reloaded_scores = dict(
        values(
            VideoScorer.load(str(tmp_path / "True")).score(metadata),
            "video_id",
            "score",
        )
    )
    assert reloaded_scores["v39"] == pytest.approx(war_score)


def test_clusters_have_low_within_cluster_variance(spark, data_dir):
    counts = query_sql_table(data_dir, "channel_agendas").to_pandas()
    profiles = (
        counts.pivot(index="channel_id", columns="pais", values="mencoes")
        .fillna(0)
        .sort_index()
    )
    shares = profiles.div(profiles.sum(axis=1), axis=0).to_numpy()
    ids, mentions, cluster, distance = map(
        np.array, zip(*values(models.channel_clusters(spark, data_dir)))
    )
    assert list(zip(ids, mentions)) == list(profiles.sum(axis=1).items())
    assert set(cluster) == set(range(6))

    centroid_distances = np.array(
        [
            np.linalg.norm(shares - shares[cluster == i].mean(axis=0), axis=1)
            for i in range(6)
        ]
    )
    assert distance == pytest.approx(centroid_distances[cluster, np.arange(len(ids))])
    assert (distance <= centroid_distances.min(axis=0) + 1e-12).mean() >= 0.95
    assert (distance**2).sum() <= 0.85 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    counts = [
        ("a", "alfa", 20),
        ("b", "alfa", 60),
        ("c", "alfa", 10),
        ("c", "beta", 10),
        ("quiet", "beta", 19),
    ]
    mentions = MENTIONS.of(
        spark, [dict(zip(("channel_id", "pais", "mencoes"), row)) for row in counts]
    )
    clusters = cluster_channels(
        channel_agendas(mentions), COUNTRIES.of(spark, countries("alfa", "beta"))
    )
    assert values(clusters) == [("a", 20, 1, 0), ("b", 60, 1, 0), ("c", 20, 0, 0)]


def forecast_errors(spark, folder: str) -> tuple[float, float]:
    """Check rows and counts, then return the total absolute errors of the model and a weekly seasonal naive baseline."""
    counts = Counter(
        (row["pais"], row["day"]) for row in query_sql_rows(folder, "dated_mentions")
    )
    training_countries = sorted(
        {country for country, date in counts if date < TRAINING_END.date()}
    )
    expected_keys = [
        (country, TRAINING_END.date() + timedelta(days))
        for country in training_countries
        for days in range(14)
    ]
    forecasts = values(models.mention_forecast(spark, folder))
    assert (
        [row[:3] for row in forecasts]
        == [(*key, counts[key]) for key in expected_keys]
        != []
    )
    assert all(0 <= row[3] < np.inf for row in forecasts)
    naive_error = sum(
        abs(counts[country, date] - counts[country, date - timedelta(7)])
        for country, date in expected_keys
    )
    return (
        sum(abs(actual - forecast) for *_, actual, forecast in forecasts),
        naive_error,
    )


def test_forecasts_cover_edge_cases_and_beat_seasonal_naive_baseline(
    spark, odd_dir, large_dir
):
    forecast_errors(spark, odd_dir)
    error, naive_error = forecast_errors(spark, large_dir)
    assert error <= naive_error


def test_forecast_ignores_same_day_and_future_data(spark):
    def run_forecast(spike: int) -> list[float]:
        counts = [10 + i % 3 + (spike if i >= 32 else 0) for i in range(35)]
        daily = MENTIONS.of(
            spark,
            [
                {"pais": "alfa", "day": day(i), "mencoes": n}
                for i, n in enumerate(counts)
            ],
        )
        return [
            value
            for _, value in values(
                forecast_mentions(daily, day(30), day(34)), "day", "forecast"
            )
        ]

    baseline = run_forecast(0)
    with_spike = run_forecast(500)
    assert with_spike[:3] == pytest.approx(baseline[:3], abs=1e-12)
    assert with_spike[4] > baseline[4]


def test_topic_model_separates_two_synthetic_topics(spark):
    rng = random.Random(2)
    vocabularies = {"alfa": [f"mar{letter}" for letter in "abcdefghijklmnop"]}
    vocabularies["beta"] = [word.replace("mar", "sol") for word in vocabularies["alfa"]]
    segments = [
        row
        for i in range(60)
        for country, words in vocabularies.items()
        for row in copy(
            f"{country}{i}",
            [f"{country} {' '.join(rng.choices(words, k=4))}" for _ in range(3)],
        )
    ]
    topics = compute_country_topics(
        SILVER.of(spark, segments),
        COUNTRIES.of(spark, countries(*vocabularies)),
        themes=2,
    )
    dominant_topics = values(topics.where("share > 0.9"), "pais", "top_words")
    assert [country for country, _ in dominant_topics] == ["alfa", "beta"]
    assert all(
        set(top_words.split()) <= set(vocabularies[country])
        for country, top_words in dominant_topics
    )


def test_topic_model_detects_rare_word_topic(spark):
    rng = random.Random(3)
    words = ["".join(letters) for letters in itertools.product("abcdefghi", repeat=4)]
    common, rare = words[:4100], words[-12:]
    segments = [
        row for i in range(14) for row in copy(f"a{i}", ["alfa", " ".join(common)])
    ]
    segments += [
        row
        for i in range(12)
        for row in copy(f"b{i}", ["beta", " ".join(rng.sample(rare, 9))])
    ]
    topics = compute_country_topics(
        SILVER.of(spark, segments),
        COUNTRIES.of(spark, countries("alfa", "beta")),
        themes=2,
    )
    (top_words,) = values(topics.where("pais = 'beta' AND share > 0.9"), "top_words")
    assert set(top_words.split()) <= set(rare)


@pytest.mark.parametrize("lengths", [[0], [5], [0, 1, 3000, *range(2, 120, 3)]])
def test_topic_mixtures_match_per_document_inference(spark, lengths):
    rng = random.Random(5)
    bags_of_words = [
        {word: rng.uniform(0.1, 3) for word in rng.sample(range(50 + n), n)}
        for n in lengths
    ] + [{7: 0.0}]
    rows = [
        (doc_id, Vectors.sparse(4000, bag)) for doc_id, bag in enumerate(bags_of_words)
    ]
    documents = materialize(spark.createDataFrame(rows, ["id", "features"]))
    expected = (
        LDA(k=3, maxIter=8, subsamplingRate=1.0, learningOffset=1.0, seed=0)
        .fit(documents)
        .transform(documents)
    )
    actual = dict(fit_topic_mixtures(documents, themes=3, steps=8).collect())
    assert len(actual) == len(bags_of_words)
    for doc_id, _, mixture in expected.collect():
        assert actual[doc_id] == (
            pytest.approx(list(mixture), rel=1e-7) if any(mixture) else None
        )


def test_every_topic_model_iteration_uses_all_cores(spark):
    sc = spark.sparkContext
    segments = [row for n in range(30) for row in copy(f"v{n}", [f"alfa mar{'x' * n}"])]
    sc.setLocalProperty("spark.jobGroup.id", "themes")
    try:
        compute_country_topics(
            SILVER.of(spark, segments).coalesce(1),
            COUNTRIES.of(spark, countries("alfa")),
            themes=2,
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("themes")
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_counts = [
        stage.numCompletedTasks for stage in map(tracker.getStageInfo, stages) if stage
    ]
    assert task_counts.count(sc.defaultParallelism) >= 20


def test_topic_mentions_sum_to_country_totals(spark, data_dir):
    mentions = Counter(
        row["pais"] for row in query_sql_rows(data_dir, "segment_mentions")
    )
    country_totals = (
        models.coverage_topics(spark, data_dir).groupBy("pais").sum("mencoes")
    )
    assert dict(values(country_totals)) == pytest.approx(dict(mentions))


def test_held_out_term_is_top_suggestion(spark):
    rng = random.Random(4)
    templates = {
        "declara {} contra": ["guerra", "embargo", "bloqueio"],
        "prepara {} assado": ["frango", "peixe", "bolo"],
        "visita {} hoje": ["museu", "parque", "bloqueio"],
    }
    sentences = [
        template.format(word)
        for template, words in templates.items()
        for word in words
        for _ in range(12)
    ]
    sentences += ["declara bloqueio contra"] * 30
    rng.shuffle(sentences)
    channels = CHANNELS.of(
        spark, [make_channel(vocabulario=["guerra", "embargo", None, "Sanção"])]
    )
    segments = SILVER.of(spark, copy("v", [*sentences, "so"]))
    suggestions = values(
        suggest_terms(segments, channels, COUNTRIES.empty(spark)), "position", "word"
    )
    assert suggestions[0] == (1, "bloqueio")
    assert not {word for _, word in suggestions} & {
        "guerra",
        "embargo",
        "frango",
        "museu",
    }


def test_held_out_default_terms_are_suggested_in_most_domains(spark, large_dir):
    held_out_terms = ["embargo", "tropas"]
    data = DataFolder(spark, large_dir)
    terms = with_terms(
        data.read(SILVER).select("channel_id").distinct(),
        data.read(CHANNELS),
        spread="channel_id",
    )
    channels = terms.withColumn(
        "vocabulario", F.array_except("terms", F.lit(held_out_terms))
    )
    suggestions = suggest_terms(
        get_current_segments(data.read(SILVER)), channels, data.read(COUNTRIES)
    )
    domains = set(values(suggestions, "dominio"))
    suggestion_counts = Counter(values(suggestions, "word"))
    assert all(suggestion_counts[term] > len(domains) / 2 for term in held_out_terms)


def test_suggestions_are_ranked_within_each_domain(spark, data_dir):
    suggestions = (
        models.action_term_suggestions(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    assert len(suggestions) > 0
    for _, ranked in suggestions.groupby("dominio"):
        assert list(ranked["position"]) == list(range(1, len(ranked) + 1))
        assert (
            ranked["similarity"].is_monotonic_decreasing
            and ranked["similarity"].between(0, 1).all()
        )
