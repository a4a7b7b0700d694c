"""Hand-computed boundary cases for the analytical rules, independent of the queries' SQL statements."""

from datetime import timedelta

import pytest

from airtime import schemas
from airtime.queries import analytics, network, operations
from airtime.schemas import CHANNELS, COUNTRIES, RUNS, SILVER, STATE
from tests.builders import (
    make_channel,
    copy,
    countries,
    day,
    hour,
    make_page,
    make_resource,
    make_state_row,
)
from tests.comparison import values

TICK = timedelta(microseconds=1)


@pytest.fixture
def timeline(landing):
    """Return a helper that writes one on-topic video to the landing folder from (text, start, duration) tuples."""

    def write_video(*segments: tuple[str, float, float]) -> str:
        rows = copy("v", [f"guerra {text}" for text, *_ in segments])
        landing.land(
            SILVER,
            [
                row | {"start": start, "duration": duration}
                for row, (_, start, duration) in zip(rows, segments)
            ],
        )
        landing.land(COUNTRIES, countries("alfa", "beta", "gama"))
        return landing.root

    return write_video


@pytest.fixture
def calendar(landing):
    """Return a helper that writes one on-topic video per (publication day, text, segment count) tuple."""

    def write_videos(*videos: tuple[int, str, int]) -> str:
        for index, (published_day, text, segment_count) in enumerate(videos):
            landing.land(SILVER, copy(str(index), [f"guerra {text}"] * segment_count))
            landing.land(
                STATE,
                [make_state_row(str(index), published_at=hour(24 * published_day))],
            )
        landing.land(COUNTRIES, countries("alfa", "beta", "gama", "delta"))
        return landing.root

    return write_videos


def test_spike_requires_ten_mentions_and_triple_the_previous_week_average(
    spark, calendar
):
    history = (0, "alfa", 28), (0, "beta", 29), (6, "delta", 50)
    folder = calendar(
        *history, (7, "alfa", 12), (7, "beta", 12), (7, "gama", 9), (15, "gama", 10)
    )
    spikes = values(
        analytics.mention_spikes(spark, folder), "pais", "day", "previous_7d", "ratio"
    )
    assert spikes == [("alfa", day(7), 28, 3.0), ("gama", day(15), 0, None)]


def test_emerging_pairs_lookback_is_exactly_28_days(spark, calendar):
    history = (0, "alfa beta", 3), (0, "alfa gama", 9), (27, "beta delta", 9)
    folder = calendar(
        *history,
        (28, "alfa beta", 3),
        (28, "beta gama", 3),
        (28, "alfa delta", 2),
        (35, "alfa gama", 3),
    )
    pairs = values(
        analytics.emerging_pairs(spark, folder),
        "week",
        "pais_a",
        "pais_b",
        "previous_4w",
        "is_new",
    )
    assert pairs == [
        (day(28), "beta", "gama", 0, True),
        (day(35), "alfa", "gama", 0, False),
    ]


def test_latency_of_exactly_one_day_misses_target(spark, landing):
    ingestion_times = hour(0) - TICK, hour(24) - TICK, hour(24), hour(30)
    landing.land(
        STATE,
        [
            make_state_row(str(ts), published_at=hour(0), ingested_at=ts)
            for ts in ingestion_times
        ],
    )
    assert values(operations.ingestion_latency(spark, landing.root)) == [
        ("mundo", day(0), 4, 2, 86399, 108000, 108000)
    ]


def test_passage_merges_mentions_across_gap_of_exactly_30_seconds(spark, timeline):
    folder = timeline(
        ("alfa", 1790, 5), ("alfa", 1792, 1), ("alfa", 1825, 2), ("alfa", 1857.001, 1)
    )
    passages = values(
        analytics.coverage_passages(spark, folder),
        "start_ms",
        "end_ms",
        "mencoes",
        "spoken_ms",
    )
    assert passages == [
        (1_790_000, 1_827_000, 3, 7000),
        (1_857_001, 1_858_001, 1, 1000),
    ]


def test_very_long_mention_yields_single_passage(spark, timeline):
    folder = timeline(("alfa", 0, 1e13), ("alfa", 1e9, 1))
    assert values(
        analytics.coverage_passages(spark, folder), "mencoes", "spoken_ms"
    ) == [(2, 10**16)]


def test_cooccurrence_window_includes_exactly_30_seconds(spark, timeline):
    folder = timeline(("alfa", 10, 1), ("beta", 40, 1), ("gama", 70.001, 1))
    pairs = values(analytics.nearby_cooccurrence(spark, folder), "pais", "partner")
    assert pairs == [("alfa", "beta"), ("beta", "alfa")]


def test_schedule_gap_must_exceed_one_and_a_half_intervals(spark, landing):
    landing.land(CHANNELS, [make_channel(intervalo_min=60)])
    run_times = hour(0), hour(1.5), hour(3) + TICK
    landing.land(
        RUNS,
        [
            {"run_id": run_id, "run_at": ts, "channel_id": "c"}
            for run_id, ts in enumerate(run_times)
        ],
    )
    assert values(
        operations.schedule_gaps(spark, landing.root), "gap_start", "gap_min"
    ) == [(hour(1.5), 90)]


def test_story_thread_continues_across_gap_of_exactly_three_days(spark, landing):
    published_at = {"a": hour(0), "b": hour(72), "c": hour(144) + TICK}
    landing.land(COUNTRIES, countries("alfa", "beta"))
    landing.land(
        SILVER,
        [
            row
            for video_id in published_at
            for row in copy(video_id, ["guerra alfa beta"] * 2)
        ],
    )
    landing.land(
        STATE,
        [
            make_state_row(video_id, published_at=ts)
            for video_id, ts in published_at.items()
        ],
    )
    threads = dict(
        values(network.story_threads(spark, landing.root), "video_id", "thread_id")
    )
    assert threads["a"] == threads["b"] != threads.get("c")


def test_country_aliases_count_once_per_segment(spark, landing):
    landing.land(
        COUNTRIES,
        [
            {"pais": name, "pais_ingles": name[0]}
            for name in ("alfa", "alfania", "beta")
        ],
    )
    landing.land(
        SILVER,
        copy("v", ["guerra alfa alfania", "alfania", "alfa beta"], duration=60.0),
    )
    assert values(
        analytics.nation_share_of_voice(spark, landing.root), "minutes", "share"
    ) == [(1, 0.25), (3, 0.75)]


def test_term_pivot_groups_other_terms_into_one_column(spark, landing):
    landing.land(CHANNELS, [make_channel(vocabulario=["guerra", "seca", "chuva"])])
    landing.land(COUNTRIES, countries("alfa"))
    landing.land(SILVER, copy("v", ["guerra alfa seca", "alfa chuva", "alfa tropas"]))
    assert values(
        analytics.country_term_pivot(spark, landing.root),
        "guerra",
        "tropas",
        "other_terms",
    ) == [(1, 0, 2)]


def test_watermark_at_latest_ingested_video_has_no_drift(spark, landing):
    watermarks = {"exact": hour(5), "behind": hour(5) - TICK}
    timestamps = {"published_at": hour(5), "ingested_at": hour(6)}
    landing.land(
        STATE,
        [
            make_state_row(name, channel_id=name, **timestamps)
            for name in (*watermarks, "unmarked")
        ],
    )
    rows = [
        {"channel_id": name, "last_published_at": ts, "videos_total": 1}
        for name, ts in watermarks.items()
    ]
    landing.land(schemas.WATERMARKS, rows)
    assert values(operations.watermark_drift(spark, landing.root), "channel_id") == [
        "behind",
        "unmarked",
    ]


def test_request_costs_one_quota_unit_per_50_videos_rounded_up(spark, landing):
    def make_request(request_id: int, hour_offset: float, video_count: int) -> dict:
        return {
            "request_id": request_id,
            "requested_at": hour(hour_offset),
            "videos": [{"video_id": str(n)} for n in range(video_count)],
        }

    landing.land(
        schemas.FEED_PAGES, [make_page(1), make_page(1), make_page(1, page_no=2)]
    )
    landing.land(
        schemas.METADATA_REQUESTS,
        [make_request(1, 1, 50), *[make_request(2, 2, 51)] * 2, make_request(3, 24, 0)],
    )
    assert values(operations.quota_usage(spark, landing.root)) == [
        (day(0), 2, 3, 0.0005),
        (day(1), None, 1, None),
    ]


def test_video_published_at_poll_time_waits_full_interval(spark, landing):
    landing.land(CHANNELS, [make_channel(max_videos_por_ciclo=2)])
    landing.land(
        schemas.VIDEO_RESOURCES,
        [make_resource(str(hours), hours) for hours in (0, 0.25, 0.5)],
    )
    assert values(
        operations.interval_tradeoff(spark, landing.root).drop("channel_id", "videos")
    ) == [
        (30, 3, 0, 2, 1500, 50),
        (60, 2, 1, 1, 2250, 25),
        (720, 2, 1, 1, 41_850, 3),
    ]
