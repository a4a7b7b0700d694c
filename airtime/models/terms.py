"""Action term suggestions: words whose usage is similar to that of the configured terms.

An action term appears in characteristic contexts, is rare in videos with no other term, and is spread evenly over the
remaining videos rather than concentrated in a few. Each word is scored on these three criteria. This only requires
word and co-occurrence counts, so no model has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import is_cleaned_form, words_of
from airtime.operators.joins import broadcast_if_small
from airtime.operators.ranking import top_per_group
from airtime.plans.channels import with_terms
from airtime.sources.scratch import Materializer, ScratchDir, materialize

DEFAULT_SUGGESTION_LIMIT = 20
_CONTEXT_WINDOW = 2
# Sentinel for all of a domain's terms pooled together. Real words are never empty, so it cannot collide.
_POOLED_TERMS_TOKEN = ""

_WORD_KEYS = ["dominio", "word"]
_CONTEXT_KEYS = ["dominio", "context"]
_VIDEO_KEYS = ["dominio", "video_id"]


def suggest_terms(
    segments: DataFrame,
    channels: DataFrame,
    countries: DataFrame,
    limit: int = DEFAULT_SUGGESTION_LIMIT,
) -> DataFrame:
    """Return the top words per domain by ``similarity`` to its terms, excluding words in terms or country names.

    The similarity is the product of three scores between 0 and 1: ``company`` (context similarity), ``focus`` and
    ``evenness``.
    """
    country_words = countries.select(F.explode(words_of("pais")).alias("word"))
    with ScratchDir(segments.sparkSession) as scratch:
        seed_words = scratch.store(_term_words(segments, channels))
        scores = (
            _context_similarity(
                scratch.store(_neighbours(segments)), seed_words, scratch.store
            )
            .join(_word_usage_stats(segments, seed_words, scratch.store), _WORD_KEYS)
            .join(seed_words, _WORD_KEYS, "left_anti")
            .join(country_words, "word", "left_anti")
            .withColumn("similarity", F.expr("round(company * focus * evenness, 12)"))
            .filter("similarity > 0")
        )
        top_candidates = top_per_group(
            scores, ["dominio"], [F.desc("similarity"), "word"], limit
        )
        metric_cols = ("similarity", "occurrences", "company", "focus", "evenness")
        return materialize(
            top_candidates.select("dominio", "position", "word", *metric_cols)
        )


def _term_words(segments: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the words in each domain's matchable terms, with the number of ``channels`` that use each."""
    words = F.array_distinct(
        F.flatten(F.transform(F.filter("terms", is_cleaned_form), words_of))
    )
    return (
        with_terms(
            segments.select("dominio", "channel_id").distinct(),
            channels,
            spread="dominio",
        )
        .select("dominio", F.explode(words).alias("word"))
        .groupBy(*_WORD_KEYS)
        .agg(F.count("*").alias("channels"))
    )


def _neighbours(segments: DataFrame) -> DataFrame:
    """Count co-occurrences of each word and ``context`` word within the context window."""
    offsets = ", ".join(
        str(offset) for offset in range(-_CONTEXT_WINDOW, _CONTEXT_WINDOW + 1) if offset
    )
    return (
        segments.selectExpr("dominio", "split(texto_limpo, ' ') AS words")
        .selectExpr("*", "posexplode_outer(words) AS (index, context)")
        .selectExpr("*", f"explode(array({offsets})) AS offset")
        .selectExpr("dominio", "get(words, index + offset) AS word", "context")
        .filter("word IS NOT NULL")
        .groupBy(*_WORD_KEYS, "context")
        .count()
    )


def _context_similarity(
    cooccurrences: DataFrame, seed_words: DataFrame, store: Materializer
) -> DataFrame:
    """Compute the cosine similarity between each word's context vector and that of the seed terms.

    Contexts are weighted by positive pointwise mutual information (PPMI). The seed terms are pooled into one vector,
    each weighted by the number of channels that use it.
    """
    seed_counts = (
        cooccurrences.join(seed_words, _WORD_KEYS)
        .groupBy(*_CONTEXT_KEYS)
        .agg(F.expr("sum(double(count) * channels) AS count"))
    )
    pair_counts = cooccurrences.unionByName(
        store(seed_counts).withColumn("word", F.lit(_POOLED_TERMS_TOKEN))
    )
    word_totals = store(
        pair_counts.groupBy(*_WORD_KEYS).agg(F.sum("count").alias("of_word"))
    )
    context_totals = word_totals.filter(F.col("word") != _POOLED_TERMS_TOKEN).toDF(
        *_CONTEXT_KEYS, "of_context"
    )
    domain_totals = broadcast_if_small(
        context_totals.groupBy("dominio").agg(F.sum("of_context").alias("of_all"))
    )
    ppmi = (
        pair_counts.join(word_totals, _WORD_KEYS)
        .join(context_totals, _CONTEXT_KEYS)
        .join(domain_totals, "dominio")
        .selectExpr(
            *_WORD_KEYS,
            "context",
            "ln(count * of_all / of_word / of_context) AS weight",
        )
        .filter("weight > 0")
    )
    seed_vectors = store(
        ppmi.filter(F.col("word") == _POOLED_TERMS_TOKEN).selectExpr(
            *_CONTEXT_KEYS, "weight AS wanted"
        )
    )
    seed_norms = broadcast_if_small(
        seed_vectors.groupBy("dominio").agg(
            F.expr("sqrt(sum(wanted * wanted)) AS norm")
        )
    )
    projection = F.expr(
        "sum(weight * wanted) / sqrt(sum(weight * weight)) AS projection"
    )
    projected = (
        ppmi.join(seed_vectors, _CONTEXT_KEYS, "left")
        .groupBy(*_WORD_KEYS)
        .agg(projection)
    )
    return projected.join(seed_norms, "dominio").selectExpr(
        *_WORD_KEYS, "projection / norm AS company"
    )


def _word_usage_stats(
    segments: DataFrame, seed_words: DataFrame, store: Materializer
) -> DataFrame:
    """Compute each word's ``occurrences`` per domain, plus two scores aggregated across all domains.

    ``focus`` is based on a z-score of how much rarer than expected the word is in videos without a term, scaled by the
    maximum over all words. ``evenness`` decreases as the word repeats within a video more often than expected by
    chance. Terms used by few of the domain's channels are down-weighted.
    """
    tokens = segments.select(
        *_VIDEO_KEYS, F.explode(words_of("texto_limpo")).alias("word")
    )
    word_counts = store(
        tokens.groupBy(*_VIDEO_KEYS, "word").agg(F.expr("double(count(*)) AS said"))
    )
    seed_weights = seed_words.selectExpr(
        *_WORD_KEYS, "channels / max(channels) OVER (PARTITION BY dominio) AS backing"
    )
    counts_by_video = word_counts.join(
        broadcast_if_small(seed_weights), _WORD_KEYS, "left"
    ).groupBy(*_VIDEO_KEYS)
    video_stats = store(
        counts_by_video.agg(
            F.sum("said").alias("size"),
            F.expr("1 - coalesce(max(backing), 0) AS off_topic"),
        )
    )
    domain_stats = video_stats.groupBy("dominio").agg(
        F.expr("sum(size * off_topic) / sum(size) AS off_share"),
        F.expr("sum(size * size) / pow(sum(size), 2) AS same"),
    )
    agg_exprs = (
        "sum(said) AS said",
        "sum(said * off_topic) AS strays",
        "sum(said * (said - 1)) AS repeats",
    )
    word_stats = (
        word_counts.join(video_stats, _VIDEO_KEYS)
        .groupBy(*_WORD_KEYS)
        .agg(*map(F.expr, agg_exprs))
    )
    word_stats = store(word_stats.join(broadcast_if_small(domain_stats), "dominio"))
    usage_scores = word_stats.groupBy("word").agg(
        F.expr(
            "1 + greatest(0, sum(said * off_share - strays) / sqrt(sum(said * off_share) + 1)) AS focus"
        ),
        F.expr(
            "least(1, sqrt((sum(said * (said - 1) * same) + 1) / (sum(repeats) + 1))) AS evenness"
        ),
    )
    scaled_scores = usage_scores.withColumn(
        "focus", F.col("focus") / usage_scores.agg(F.max("focus")).first()[0]
    )
    return word_stats.selectExpr(*_WORD_KEYS, "bigint(said) AS occurrences").join(
        scaled_scores, "word"
    )
