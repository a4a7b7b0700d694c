"""Test reading raw platform API responses, using synthetic payloads."""

import json

import pytest

from airtime.plans.feeds import video_metadata
from airtime.schemas import FEED_PAGES, VIDEO_REGISTER, VIDEO_RESOURCES
from airtime.sources.responses import ResponseFolder
from airtime.streaming.aggregates import video_registry
from tests.builders import hour
from tests.comparison import values


@pytest.fixture
def answers(spark, tmp_path) -> ResponseFolder:
    snippet = {
        "title": "T",
        "publishedAt": "2025-03-10T01:00:00Z",
        "tags": ["a", "b"],
        "categoryId": "25",
    }
    snippet |= {
        "description": "d" * 600,
        "defaultAudioLanguage": "pt",
        "liveBroadcastContent": "live",
        "extra": {},
    }
    stats = {"commentCount": "3", "viewCount": "1"}
    video = {
        "id": "v",
        "snippet": snippet,
        "statistics": stats,
        "contentDetails": {"duration": "PT1S"},
    }
    entry = {"snippet": snippet, "contentDetails": {"videoId": "v"}}
    responses = {
        FEED_PAGES.name: {
            "polled_at": "2025-03-10T02:00:00Z",
            "page_no": 1,
            "items": [entry],
            "nextPageToken": "x",
        },
        VIDEO_RESOURCES.name: {
            "fetched_at": "2025-03-10T02:00:00Z",
            "items": [video, {"id": "bare"}, None],
        },
    }
    for name, response in responses.items():
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"channel_id": "c"} | response) + "\n<html>cut off"
        )
    return ResponseFolder(spark, str(tmp_path))


def test_response_yields_one_row_per_video(answers):
    assert values(video_metadata(answers.read(VIDEO_RESOURCES))) == [
        ("bare", "c", "", "", None, "", 0, 0, 0, "", "", "", "none"),
        ("v", "c", "T", "d" * 500, hour(1), "PT1S", 1, 0, 3, "a,b", "25", "pt", "live"),
    ]


def test_pages_can_be_streamed(answers, lake):
    video_registry(lake, answers.stream(FEED_PAGES)).catch_up()
    assert values(lake.read(VIDEO_REGISTER)) == [
        ("c", "v", hour(2), hour(2), 1, hour(1))
    ]
