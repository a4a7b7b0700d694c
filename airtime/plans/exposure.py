"""Share-of-voice metrics for country mentions, by duration, channel and audience size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.numbers import zero_if_null, share_of_group_total
from airtime.functions.text import clean_text, contains_phrase
from airtime.operators.phrases import match_phrases
from airtime.plans.coverage import Coverage, match_countries
from airtime.plans.reports import country_blocs
from airtime.sources.scratch import materialize

_COUNTRY_KEY = ["dominio", "pais"]


def share_of_voice(mentions: DataFrame) -> DataFrame:
    """Return each country's minutes from the Gold mention table and their share of the domain total."""
    return mentions.select(
        *_COUNTRY_KEY,
        "minutes",
        share_of_group_total("minutes", "dominio").alias("share")
    )


def bloc_share_of_voice(coverage: Coverage) -> DataFrame:
    """Compute segment count, minutes and share per bloc."""
    return _group_share_of_voice(coverage, country_blocs(coverage.countries), "bloco")


def nation_share_of_voice(coverage: Coverage) -> DataFrame:
    """Compute segment count, minutes and share per nation, grouping aliases by English name where one exists."""
    nations = coverage.countries.selectExpr(
        "pais", "coalesce(pais_ingles, pais) AS nation"
    )
    return _group_share_of_voice(coverage, nations, "nation")


def _group_share_of_voice(
    coverage: Coverage, country_groups: DataFrame, group_col: str
) -> DataFrame:
    """Compute share of voice per country group, counting each segment once per group.

    Keeping only the mentioned member that sorts first deduplicates the matches without a shuffle.
    """
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("pais")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members = country_groups.withColumn(
        "earlier", F.collect_list("pais").over(preceding_window)
    )
    matches = match_phrases(coverage.silver, "texto_limpo", members, "pais")
    is_first_match = ~F.exists(
        "earlier", lambda country: contains_phrase("texto_limpo", country)
    )
    # Use explode because a filter would be pushed down into the per-word join and disable codegen for it.
    deduped = matches.withColumn(
        group_col, F.explode(F.when(is_first_match, F.array(group_col)))
    )
    return (
        coverage.per_video(deduped, group_col)
        .groupBy("dominio", group_col)
        .agg(
            F.sum("mencoes").alias("segments"), (F.sum("seconds") / 60).alias("minutes")
        )
        .withColumn("share", share_of_group_total("minutes", "dominio"))
    )


def audience_weighted_exposure(coverage: Coverage, metadata: DataFrame) -> DataFrame:
    """Compute each country's mention minutes weighted by video view count."""
    views = zero_if_null("view_count")
    return (
        coverage.video_mentions.join(
            metadata.select("video_id", "view_count"), "video_id", "left"
        )
        .groupBy(*_COUNTRY_KEY)
        .agg(
            F.count("*").alias("videos"),
            F.count_if(views > 0).alias("viewed_videos"),
            (F.sum(F.col("seconds") * views) / 60).alias("view_minutes"),
        )
        .withColumn("share", share_of_group_total("view_minutes", "dominio"))
    )


def channel_country_lift(coverage: Coverage) -> DataFrame:
    """Compute lift as a country's share of a channel's mentions divided by its share of the domain's mentions."""
    per_channel = materialize(
        coverage.video_mentions.groupBy("dominio", "channel_id", "pais").agg(
            F.sum("mencoes").alias("mencoes")
        )
    )
    per_domain = (
        per_channel.groupBy(*_COUNTRY_KEY)
        .agg(F.sum("mencoes").alias("mencoes"))
        .select(
            *_COUNTRY_KEY,
            share_of_group_total("mencoes", "dominio").alias("domain_share")
        )
    )
    return (
        per_channel.withColumn(
            "channel_share", share_of_group_total("mencoes", "dominio", "channel_id")
        )
        .join(per_domain, _COUNTRY_KEY)
        .select(*per_channel.columns, "channel_share", "domain_share")
        .withColumn("lift", F.col("channel_share") / F.col("domain_share"))
    )


def title_mention_agreement(coverage: Coverage, state: DataFrame) -> DataFrame:
    """Count the on-topic videos that mention each country in the title only, the captions only, or both."""
    coverage = coverage.with_stored_gate()
    titles = coverage.passing.select("video_id", "dominio").join(
        state.select("video_id", "title"), "video_id"
    )
    title_mentions = match_countries(
        titles.withColumn("texto_limpo", clean_text(F.col("title"))), coverage.countries
    )
    all_mentions = title_mentions.select(
        "video_id", *_COUNTRY_KEY, F.lit(True).alias("is_title")
    ).unionByName(
        coverage.video_mentions.select(
            "video_id", *_COUNTRY_KEY, F.lit(False).alias("is_title")
        )
    )
    in_title = F.col("title")
    in_captions = F.col("captions")
    return (
        all_mentions.groupBy("video_id", *_COUNTRY_KEY)
        .agg(
            F.bool_or("is_title").alias("title"),
            F.bool_or(~F.col("is_title")).alias("captions"),
        )
        .groupBy(*_COUNTRY_KEY)
        .agg(
            F.count_if(in_title & in_captions).alias("in_both"),
            F.count_if(~in_captions).alias("title_only"),
            F.count_if(~in_title).alias("captions_only"),
        )
    )
