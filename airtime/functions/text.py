"""Caption text normalisation and whole-phrase matching."""

import functools
import itertools
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Filler words in spoken Portuguese. Words of one or two letters are always dropped, so they are not listed.
STOP_WORDS = (
    "entao",
    "olha",
    "tipo",
    "veja",
    "bem",
    "que",
    "aqui",
    "isso",
    "pratica",
    "com",
    "para",
)

_PLANES_WITH_LETTERS_AND_MARKS = (range(0x20000), range(0xE0000, 0xE1000))


@functools.cache
def _build_translation_table() -> tuple[str, str]:
    """Build ``translate`` arguments that map uppercase and accented letters to a-z and remove combining marks.

    Spark has no Unicode normalisation, so the per-character mapping is precomputed here.
    """
    letter_map, combining_marks = {}, []
    for char in map(chr, itertools.chain(*_PLANES_WITH_LETTERS_AND_MARKS)):
        category = unicodedata.category(char)
        if category == "Mn":
            combining_marks.append(char)
        elif category in ("Lu", "Ll"):
            base = unicodedata.normalize("NFD", char.lower())[0]
            if base != char and base in string.ascii_lowercase:
                letter_map[char] = base
    return "".join([*letter_map, *combining_marks]), "".join(letter_map.values())


def clean_words(text: Column) -> Column:
    """Tokenise raw text into lowercase, unaccented words of at least three letters, excluding stop words."""
    normalised = F.translate(F.coalesce(text, F.lit("")), *_build_translation_table())
    return F.filter(
        F.regexp_extract_all(normalised, F.lit("[a-z]{3,}"), 0),
        lambda word: ~word.isin(*STOP_WORDS),
    )


def clean_text(text: Column) -> Column:
    """Join the output of ``clean_words`` with single spaces. Return an empty string for null input."""
    return F.array_join(clean_words(text), " ")


def words_of(cleaned: Column | str) -> Column:
    """Split cleaned text into words. The text must not be empty."""
    return F.split(cleaned, " ")


def is_cleaned_form(phrase: Column) -> Column:
    """Check whether a phrase consists of a-z words separated by single spaces, as required to match cleaned text."""
    return phrase.rlike(r"\A[a-z]++(?: [a-z]++)*+\z")


def contains_phrase(cleaned: Column | str, phrase: Column | str) -> Column:
    """Check whether the text contains the exact phrase, delimited by spaces or the start or end of the text."""
    space = F.lit(" ")
    return F.concat(space, cleaned, space).contains(F.concat(space, phrase, space))


def sentence_case(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest of the string, including later words."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))
