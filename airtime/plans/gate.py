"""Topic filter: find the action terms in each video's captions.

A term can span segments, but concatenating each video's text would shuffle all of Silver and put an entire video
into one task. Instead, the text is reduced in three steps, each of which preserves every possible match:

1. The scan records the terms contained in a single segment and keeps text only for the few *open* segments, which
   start or end with a word of a multi-word term. Other segments keep only their position, as one bit in a bitmask.
2. Within each block of consecutive positions, the open segments are concatenated, with placeholders for the other
   segments, and searched.
3. The first and last few words of each block are concatenated and searched for terms that cross a block boundary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.phrases import match_phrases
from airtime.plans.channels import prepare_term_lookup, with_terms
from airtime.plans.copies import get_copy_key, keep_latest_copy

BLOCK_SIZE = 4096


def match_video_terms(silver: DataFrame, channels: DataFrame) -> DataFrame:
    """Return one row per video's current copy, with its ``segments`` count, ``terms``, terms ``found`` and ``passes``."""
    return keep_latest_copy(match_copy_terms(silver, channels))


def match_copy_terms(silver: DataFrame, channels: DataFrame) -> DataFrame:
    """Match terms like ``match_video_terms``, but include outdated copies."""
    group_keys = [*get_copy_key(silver), "channel_id"]
    blocks = with_terms(
        _with_block_text(_aggregate_blocks(silver, channels, group_keys)), channels
    )
    return _merge_blocks(_search_blocks(blocks), group_keys)


def topic_gate(topic_filter: DataFrame) -> DataFrame:
    """Report whether each video from ``match_video_terms`` is on topic and how many distinct terms it matched."""
    return topic_filter.selectExpr(
        "video_id", "dominio", "channel_id", "size(found) AS terms_found", "passes"
    )


def term_match_stats(topic_filter: DataFrame) -> DataFrame:
    """Count, per domain and term, the videos it applies to, those it matches, and those where it is the only match."""
    is_match = F.array_contains("found", F.col("termo"))
    return (
        topic_filter.select("dominio", "found", F.explode("terms").alias("termo"))
        .groupBy("dominio", "termo")
        .agg(
            F.count("*").alias("videos"),
            F.count_if(is_match).alias("found_in"),
            F.count_if(is_match & (F.size("found") == 1)).alias("only_term_in"),
        )
    )


def _match_term_tokens(silver: DataFrame, channels: DataFrame) -> DataFrame:
    """Return one row per segment and matched ``cue``: a full term, or a word of a multi-word term (``is_part``)."""
    segments, terms = prepare_term_lookup(silver, channels)
    term_tokens = (
        terms.selectExpr("*", "explode(array_append(split(termo, ' '), termo)) AS cue")
        .groupBy("vocabulary", "cue")
        .agg(F.expr("bool_or(cue != termo) AS is_part"))
    )
    return match_phrases(
        segments, "texto_limpo", term_tokens, "cue", scope="vocabulary"
    )


def _aggregate_blocks(
    silver: DataFrame, channels: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Collect each block's matches (``cues``), ``open`` segments and segment positions as 64-bit masks (``places``)."""
    is_open = "is_part AND (startswith(texto_limpo, cue) OR endswith(texto_limpo, cue))"
    matches = _match_term_tokens(silver, channels).selectExpr(
        *group_keys, "ordem", "cue", f"if({is_open}, texto_limpo, NULL) AS text"
    )
    position_masks = silver.groupBy(
        *group_keys, F.expr("ordem - ordem % 64 AS ordem")
    ).agg(F.expr("bit_or(shiftleft(1L, int(ordem % 64))) AS mask"))
    return (
        matches.unionByName(position_masks, allowMissingColumns=True)
        .groupBy(*group_keys, F.expr(f"ordem div {BLOCK_SIZE} AS block"))
        .agg(
            F.expr("sum(bit_count(mask)) AS segments"),
            F.expr("collect_set(cue) AS cues"),
            F.expr(
                "sort_array(collect_set(struct(ordem, text)) FILTER (WHERE text IS NOT NULL)) AS open"
            ),
            F.expr(
                "collect_list(struct(ordem, mask)) FILTER (WHERE mask IS NOT NULL) AS places"
            ),
        )
    )


def _matched_terms_sql(text_col: str) -> str:
    """Build a SQL expression for the row's terms that occur in ``text_col``. The '_' placeholder never matches."""
    contains_term = f"contains(' ' || {text_col} || ' ', ' ' || term || ' ') AND NOT contains(term, '_')"
    return f"if({text_col} = '_', array(), filter(terms, term -> {contains_term}))"


def _with_block_text(blocks: DataFrame) -> DataFrame:
    """Add each block's ``text``. Open segments are adjacent if their ranks among occupied positions are consecutive."""
    # The left shift discards the bits for positions after this segment.
    prefix_mask = (
        "shiftleft(place.mask, int(greatest(place.ordem + 63 - segment.ordem, 0)))"
    )
    ranks_sql = f"""
        transform(open, segment -> aggregate(places, 0, (rank, place) ->
            rank + if(place.ordem > segment.ordem, 0, bit_count({prefix_mask}))))
    """
    text_sql = """
        concat_ws(' ',
            transform(open, (segment, i) -> if(ranks[i] = nvl(get(ranks, i - 1), 0) + 1, '', '_ ') || segment.text),
            if(array_max(ranks) = segments, NULL, '_'))
    """
    return blocks.selectExpr("*", f"{ranks_sql} AS ranks").selectExpr(
        "*", f"{text_sql} AS text"
    )


def _search_blocks(blocks: DataFrame) -> DataFrame:
    """Add the terms ``found`` in each block and its ``edges``: a prefix and suffix, each as long as the longest term."""
    prefix = "substring_index(text, ' ', reach)"
    suffix = "substring_index(text, ' ', -reach)"
    max_term_words = (
        "if(text = '_', 1, array_max(transform(terms, term -> size(split(term, ' ')))))"
    )
    return blocks.selectExpr("*", f"{max_term_words} AS reach").selectExpr(
        "*",
        f"array_union(array_intersect(terms, cues), {_matched_terms_sql('text')}) AS found",
        f"if(text = {prefix}, text, {prefix} || ' _ ' || {suffix}) AS edges",
    )


def _merge_blocks(blocks: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge blocks into one row per copy. Partitioning by video alone lets ``keep_latest_copy`` reuse the shuffle."""
    return (
        blocks.repartition("video_id")
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(segments) AS segments"),
            F.expr("first(terms) AS terms"),
            F.expr("flatten(collect_set(found)) AS found"),
            F.expr(
                "array_join(sort_array(collect_list(struct(block, edges))).edges, ' ') AS seams"
            ),
        )
        .selectExpr(
            *group_keys,
            "segments",
            "terms",
            f"array_union(found, {_matched_terms_sql('seams')}) AS found",
        )
        .selectExpr("*", "size(found) > 0 AS passes")
    )
