"""Tests that the topic filter matches a naive search of each video's concatenated text."""

import random

import pytest

from airtime.plans.gate import BLOCK_SIZE, match_video_terms
from airtime.schemas import CHANNELS, SILVER
from tests.builders import make_channel, copy, day
from tests.comparison import values


def found_terms(spark, segments: list[dict], *channels: dict) -> dict[str, list[str]]:
    matches = match_video_terms(
        SILVER.of(spark, segments), CHANNELS.of(spark, list(channels))
    )
    return {
        video_id: sorted(terms)
        for video_id, terms in values(matches, "video_id", "found")
    }


def test_term_matches_across_index_gaps_but_not_intervening_segments(spark):
    segments = [
        *copy("gap", {3: "pedem cessar", 5 * BLOCK_SIZE: "fogo hoje"}),
        *copy(
            "interrupted",
            {3: "pedem cessar", 2 * BLOCK_SIZE: "algo", 5 * BLOCK_SIZE: "fogo hoje"},
        ),
        *copy("reversed", ["fogo", "cessar"]),
        *copy("inside words", ["processar", "fogos"]),
    ]
    matches = found_terms(spark, segments, make_channel(vocabulario=["cessar fogo"]))
    assert matches == {
        "gap": ["cessar fogo"],
        "interrupted": [],
        "reversed": [],
        "inside words": [],
    }


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_uses_channel_vocabulary_or_falls_back_to_default(
    spark, monkeypatch, can_broadcast
):
    monkeypatch.setattr("airtime.plans.channels.is_small", lambda _: can_broadcast)
    vocabularies = {
        "own": ["tarifa"],
        "unset": None,
        "empty": [],
        "blank": [None, ""],
        "accented": ["Guerra"],
    }
    segments = [
        row
        for name in [*vocabularies, "unknown"]
        for row in copy(name, ["guerra tarifa"], channel_id=name)
    ]
    matches = found_terms(
        spark,
        segments,
        *(
            make_channel(name, vocabulario=terms)
            for name, terms in vocabularies.items()
        ),
    )
    default_matches = dict.fromkeys(("unset", "empty", "unknown"), ["guerra"])
    assert matches == default_matches | {"own": ["tarifa"], "blank": [], "accented": []}


def test_matches_only_current_transcript_version(spark):
    segments = [
        *copy("v", ["paz", "guerra"]),
        *copy("v", ["tropas"], dt=day(1), dominio="a"),
    ]
    assert found_terms(
        spark, [*segments, *copy("v", ["acordo"], dt=day(1), dominio="b")]
    ) == {"v": ["acordo"]}


def test_multiword_terms_match_across_segment_and_block_boundaries(spark):
    rng = random.Random(11)
    words = ["aaa", "bbb", "ccc", "xaaa", "zzz"]
    terms = sorted(
        {" ".join(rng.choices(words[:3], k=rng.randint(1, 6))) for _ in range(120)}
    )
    positions = [
        block * BLOCK_SIZE + offset
        for block in range(8)
        for offset in (0, 1, 63, 64, BLOCK_SIZE - 1)
    ]
    videos = {
        str(index): {
            position: " ".join(
                rng.choices(words, [6, 6, 6, 1, 1], k=rng.choice([1, 1, 2, 8]))
            )
            for position in sorted(rng.sample(positions, rng.randint(1, 25)))
        }
        for index in range(300)
    }
    segments = [
        row for video_id, texts in videos.items() for row in copy(video_id, texts)
    ]
    rng.shuffle(segments)
    expected = {
        video_id: [
            term for term in terms if f" {term} " in f" {' '.join(texts.values())} "
        ]
        for video_id, texts in videos.items()
    }
    assert found_terms(spark, segments, make_channel(vocabulario=terms)) == expected
