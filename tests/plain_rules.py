"""Sequential pure-Python reference implementations of the rules that cannot be expressed in SQL."""

import hashlib
import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

FILLERS = set("entao olha tipo veja bem que aqui isso pratica com para".split())


def cleaned(text: str | None) -> str:
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    combining_marks = {
        ord(char): None for char in decomposed if unicodedata.category(char) == "Mn"
    }
    return " ".join(
        word
        for word in re.findall("[a-z]{3,}", decomposed.translate(combining_marks))
        if word not in FILLERS
    )


def text_hash(texts: list[str]) -> str:
    return hashlib.sha256(" ".join(texts).encode()).hexdigest()[:16]


def parse_caption_document(body: str | None) -> dict | None:
    """Parse a caption file's JSON body, returning None if it is malformed or fails schema validation."""

    def has_valid_types(record: dict, allowed_types: tuple, *fields: str) -> bool:
        return all(
            record.get(field) is None or type(record[field]) in allowed_types
            for field in fields
        )

    try:
        document = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    is_valid = (
        isinstance(document, dict)
        and has_valid_types(document, (str,), "video_id", "channel_id", "lang")
        and document.get("video_id")
        and isinstance(document.get("segments"), list)
        and all(
            isinstance(segment, dict)
            and has_valid_types(segment, (str,), "text")
            and has_valid_types(segment, (int, float), "start", "duration")
            for segment in document["segments"]
        )
    )
    return document if is_valid else None


def simulate_service_runs(
    channels: list[dict],
    pages: list[dict],
    entries: list[dict],
    metadata: list[dict],
    outcomes: dict,
    watermarks: dict,
) -> list[dict]:
    """Simulate one ingestion cycle per poll and return the run log.

    Updates ``outcomes`` (keyed by video ID) and ``watermarks`` (keyed by channel ID) in place.
    """
    videos_by_id = {video["video_id"]: video for video in metadata}
    active_channels = {
        channel["channel_id"]: channel
        for channel in channels
        if channel["ativo"] is not False
    }
    entries_by_poll = defaultdict(list)
    for entry in sorted(entries, key=lambda entry: entry["position"]):
        if (
            entry["page_no"] in (1, 2)
            and entry["video_id"] is not None
            and entry["published_at"]
        ):
            entries_by_poll[entry["polled_at"], entry["channel_id"]].append(entry)

    runs = []
    for polled_at, channel_id in sorted(
        {(page["polled_at"], page["channel_id"]) for page in pages}
    ):
        if channel_id not in active_channels:
            continue
        watermark, max_videos = (
            watermarks.get(channel_id),
            active_channels[channel_id]["max_videos_por_ciclo"],
        )
        new_video_ids = [
            entry["video_id"]
            for entry in entries_by_poll[polled_at, channel_id]
            if entry["published_at"] >= polled_at - timedelta(days=30)
            and (watermark is None or entry["published_at"] > watermark)
        ]
        candidates = [
            videos_by_id[video_id]
            for video_id in videos_by_id.keys()
            & new_video_ids[: 5 if max_videos is None else max(max_videos, 0)]
        ]
        discovered = [
            video
            for video in candidates
            if video["channel_id"] == channel_id
            and video["live_broadcast_content"] not in ("live", "upcoming")
        ]
        outcome_counts = Counter(
            outcomes.get(video["video_id"], "no_caption") for video in discovered
        )
        for video in discovered:
            if outcomes.get(video["video_id"]) == "ingested":
                outcomes[video["video_id"]] = "unchanged"
        if outcome_counts["ingested"]:
            watermarks[channel_id] = max(
                filter(
                    None, [watermark, *(video["published_at"] for video in discovered)]
                ),
                default=None,
            )
        runs.append(
            {
                "channel_id": channel_id,
                "run_at": polled_at,
                "canal": active_channels[channel_id]["nome"],
                "dominio": active_channels[channel_id]["dominio"],
            }
            | {
                "descobertos": len(discovered),
                "ingeridos": outcome_counts["ingested"],
                "pulados": outcome_counts["unchanged"],
            }
            | {"falhas": outcome_counts["no_caption"] + outcome_counts["rejected"]}
        )
    return runs
