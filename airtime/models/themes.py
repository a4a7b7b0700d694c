"""Topic modelling of the on-topic captions with latent Dirichlet allocation (LDA)."""

from pyspark.ml.feature import IDF, HashingTF, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import share_of_group_total
from airtime.functions.text import words_of
from airtime.models.lda import fit_topic_mixtures
from airtime.operators.joins import broadcast_if_small
from airtime.operators.ranking import top_per_group
from airtime.plans.coverage import match_countries
from airtime.schemas import COUNTRY_THEMES
from airtime.sources.scratch import Materializer, ScratchDir, materialize

NUM_TOPICS = 8
WORDS_PER_TOPIC = 10
NUM_FEATURES = 1 << 15
# Long videos are chunked into several documents to bound the document size.
_DOCUMENT_KEY = ["video_id", "stretch"]
_SEGMENTS_PER_DOCUMENT = 256
_MAX_ITERATIONS = 20


def compute_country_topics(
    segments: DataFrame,
    countries: DataFrame,
    themes: int = NUM_TOPICS,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Return mention counts per country and topic (``theme``), with each topic's ``top_words``.

    Each mention is split across topics by the topic mixture of its video chunk. ``share`` is the topic's fraction of
    the country's mentions, and ``lift`` divides that by its fraction of all mentions. Country names are excluded so
    that topics capture subjects rather than places. The remaining words are hashed into ``num_features`` buckets to
    bound the model size, and every training step samples from all documents.
    """
    chunked_segments = segments.withColumn(
        "stretch", F.expr(f"ordem div {_SEGMENTS_PER_DOCUMENT}")
    )
    country_words = broadcast_if_small(
        countries.select(F.explode(words_of("pais")).alias("word"))
    )
    tokens = chunked_segments.select(
        *_DOCUMENT_KEY, F.explode(words_of("texto_limpo")).alias("word")
    )
    with ScratchDir(segments.sparkSession) as scratch:
        word_counts = scratch.store(
            tokens.join(country_words, "word", "left_anti")
            .groupBy(*_DOCUMENT_KEY, "word")
            .count()
        )
        if word_counts.isEmpty():
            return COUNTRY_THEMES.empty(segments.sparkSession)
        mixtures = materialize(
            _fit_topic_distributions(
                scratch.store(_hash_term_frequencies(word_counts, num_features)),
                themes,
                scratch.store,
            )
        )
        top_words = materialize(_top_words(word_counts, mixtures, themes))
    overall_share = F.expr(
        "sum(mencoes) OVER (PARTITION BY theme) / sum(mencoes) OVER ()"
    )
    mixture = F.coalesce("mixture", F.lit([1 / themes] * themes))
    return COUNTRY_THEMES.conform(
        match_countries(chunked_segments, countries)
        .groupBy(*_DOCUMENT_KEY, "pais")
        .count()
        .join(mixtures, _DOCUMENT_KEY, "left")
        .select("pais", "count", F.posexplode(mixture).alias("theme", "part"))
        .groupBy("pais", "theme")
        .agg(F.expr("sum(count * part) AS mencoes"))
        .filter("mencoes > 0")
        .join(top_words, "theme", "left")
        .withColumn("share", share_of_group_total("mencoes", "pais"))
        .withColumn("lift", F.col("share") / overall_share)
    )


def _hash_term_frequencies(word_counts: DataFrame, num_features: int) -> DataFrame:
    bags = word_counts.groupBy(*_DOCUMENT_KEY).agg(
        F.expr("flatten(collect_list(array_repeat(word, int(count)))) AS words")
    )
    return (
        HashingTF(numFeatures=num_features, inputCol="words", outputCol="counts")
        .transform(bags)
        .drop("words")
    )


def _fit_topic_distributions(
    documents: DataFrame, themes: int, store: Materializer
) -> DataFrame:
    """Fit LDA and return each document's topic ``mixture``.

    Words are IDF-weighted so that common ones do not dominate the topics. Unused hash buckets are dropped, since
    their prior mass would let the first topic that grows absorb the others.
    """
    idf_model = IDF(inputCol="counts", outputCol="weights").fit(documents)
    used_features = [
        feature for feature, doc_freq in enumerate(idf_model.docFreq) if doc_freq
    ]
    slicer = VectorSlicer(
        inputCol="weights", outputCol="features", indices=used_features
    )
    tfidf = store(
        slicer.transform(idf_model.transform(documents)).select(
            *_DOCUMENT_KEY, "features"
        )
    )
    return fit_topic_mixtures(tfidf, themes, _MAX_ITERATIONS)


def _top_words(word_counts: DataFrame, mixtures: DataFrame, themes: int) -> DataFrame:
    """Return the words that contribute most to each topic's KL divergence from the overall word distribution."""
    topic_word_counts = (
        word_counts.join(mixtures.filter("mixture IS NOT NULL"), _DOCUMENT_KEY)
        .groupBy("word")
        .agg(
            F.array(
                *(F.expr(f"sum(count * mixture[{topic}])") for topic in range(themes))
            ).alias("sums")
        )
        .select("word", F.posexplode("sums").alias("theme", "said"))
    )
    topic_shares = (
        topic_word_counts.groupBy("theme")
        .agg(F.sum("said").alias("size"))
        .selectExpr("theme", "size / sum(size) OVER () size")
    )
    word_shares = topic_word_counts.withColumn(
        "share", share_of_group_total("said", "word")
    ).join(F.broadcast(topic_shares), "theme")
    top_words = top_per_group(
        word_shares,
        ["theme"],
        [F.expr("said * ln(share / size)").desc(), "word"],
        WORDS_PER_TOPIC,
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word"))).word
    return top_words.groupBy("theme").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )
