"""Phrase matching: join texts to the lexicon phrases they contain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import is_cleaned_form, words_of
from airtime.operators.joins import is_small


def match_phrases(
    df: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    phrase_col: str,
    scope: str | None = None,
    and_alone: bool = False,
) -> DataFrame:
    """Return one row per input row and lexicon entry whose phrase occurs in the cleaned text as whole words.

    Each word of a text is equi-joined to the phrases' first words, and only candidates whose second word also matches
    are compared in full, so the cost scales with the texts rather than the lexicon. The join key is a 64-bit hash
    because Spark probes numeric keys several times faster than strings; the full comparison filters out collisions.
    A small lexicon is broadcast; a larger one is shuffle-joined without carrying the full texts. Streaming input is
    supported only in the broadcast case.

    ``scope`` names a column on both sides that is hashed into the join key, so rows match only entries in their scope.
    With ``and_alone``, every row is also emitted once with a null entry, so totals can be computed in the same pass.
    """

    def build_join_key(word_col: str) -> str:
        return f"xxhash64({scope}, {word_col})" if scope else f"xxhash64({word_col})"

    lexicon_cols = [name for name in lexicon.columns if name != scope]
    lexicon = lexicon.filter(is_cleaned_form(F.col(phrase_col)))
    if not is_small(lexicon):
        scope_cols = [scope] if scope else []
        matched = _match_by_shuffle(
            df, text_col, lexicon, phrase_col, scope_cols
        ).select(*df.columns, *lexicon_cols)
        return (
            matched.unionByName(df, allowMissingColumns=True) if and_alone else matched
        )
    prefix_exprs = (
        f"split({phrase_col}, ' ')[0] AS _first",
        f"get(split({phrase_col}, ' '), 1) AS _second",
    )
    entries = F.broadcast(
        lexicon.selectExpr("*", *prefix_exprs).selectExpr(
            *lexicon_cols, "_first", "_second", f"{build_join_key('_first')} AS _key"
        )
    )
    split_expr = (
        f"array_append(split({text_col}, ' '), NULL)"
        if and_alone
        else f"split({text_col}, ' ')"
    )
    # A non-outer explode would make Spark infer a filter that splits every text two more times.
    words = df.selectExpr("*", f"{split_expr} AS _words").selectExpr(
        "*", "posexplode_outer(_words) AS (_index, _word)"
    )
    padded = f"' ' || {text_col} || ' '"
    is_first_occurrence = F.expr(f"""
        {build_join_key("_word")} = _key AND CASE
            WHEN _second IS NULL THEN array_position(_words, _first) = _index + 1
            WHEN _second = get(_words, _index + 1)
            THEN instr({padded}, ' ' || {phrase_col} || ' ') = length(substring_index({padded}, ' ', _index + 1)) + 1
        END
    """)
    if and_alone:
        matched = words.join(entries, is_first_occurrence, "left").filter(
            "_key IS NOT NULL OR _word IS NULL"
        )
    else:
        matched = words.join(entries, is_first_occurrence)
    return matched.selectExpr(*df.columns, *lexicon_cols)


def _match_by_shuffle(
    df: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    phrase_col: str,
    scope_cols: list[str],
) -> DataFrame:
    """Match phrases by shuffle-joining n-grams of each phrase length to the lexicon.

    N-grams are shuffled with a digest instead of the full text, and only the matches are joined back to the texts.
    """
    ngram_sizes = [
        size
        for (size,) in lexicon.select(F.size(words_of(phrase_col))).distinct().collect()
    ]
    keyed = df.withColumn("_digest", F.unhex(F.sha2(text_col, 256)))
    matches = (
        keyed.select("_digest", *scope_cols, words_of(text_col).alias("_words"))
        .selectExpr("*", "posexplode_outer(_words) AS (_index, _word)")
        .withColumn("_length", F.explode(F.lit(ngram_sizes)))
        .filter("_index + _length <= size(_words)")
        .selectExpr(
            "_digest",
            *scope_cols,
            f"array_join(slice(_words, _index + 1, _length), ' ') AS {phrase_col}",
        )
        .join(lexicon, [*scope_cols, phrase_col], "left_semi")
        .distinct()
    )
    return keyed.join(
        matches.join(lexicon, [*scope_cols, phrase_col]), ["_digest", *scope_cols]
    )
