"""Generate a small version of every input table, consisting mostly of edge cases.

All data is synthetic, including the malformed texts, timestamps and documents. Values are drawn from short lists,
so ties, duplicates and boundary cases are common.
"""

import json
import random
from datetime import timedelta

from airtime import schemas
from tests.builders import Landing, day, hour
from tests.plain_rules import text_hash

NAN = float("nan")
CHANNEL_IDS = ["a", "A", "b|1", "ç", "", "off", "removed"]
DOMAINS = ["mundo", "mundo", "mundo", "Mundo", "a/b=c %", "007", ""]
NAMES = ["alfa", "beta", "gama", "delta", "nova alfa", "alfa norte", "epsilon", "zeta"]
WORDS = [
    *NAMES,
    *"guerra acordo cessar fogo total alfas nova norte posguerra lua mar sol".split(),
]
RAW_TEXTS = [
    "Guerra na ALFA!",
    "então, olha: Béta e Gâma",
    "cessar",
    "fogo; Nova-Alfa",
    "ﬁm ＡＬＦＡ straße İstambul",
    "delta2beta acordo\tzeta",
    "Ελλάδα 🌍 42",
    "",
]
SHORT_TRACK = "guerra alfa"
TIME_TEXTS = [
    None,
    "",
    "2025-02-30T00:00:00Z",
    " 2025-03-10T00:00:00Z",
    "2025-03-10T00:00:00",
    "2025-03-10",
]
COUNT_TEXTS = [
    None,
    "",
    "7",
    "007",
    "-1",
    "1.5",
    " 5",
    "5\n",
    "٣",
    "9" * 18,
    "9" * 19,
    "4294967296",
]
DURATIONS = [
    None,
    "PT4M7S",
    "P1DT2M",
    "P0D",
    "P",
    "PT",
    "P1DT",
    "pt1s",
    "PT1S2M",
    "PT1234567890S",
    "PT90S",
]
ERRORS = [None, "", "sem legenda", "Timeout: a: b", ":", " blocked", "🌍" * 400]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>502</html>",
    '{"video_id": "x", "segments": [',
    '{"video_id": "x", "segments": []} trailing',
    '{"video_id": "x", "segments": []}, {"video_id": "y", "segments": []}',
    '[{"video_id": "x", "segments": []}]',
    "{'video_id': 'x', 'segments': []}",
    '{"video_id": "", "segments": []}',
    '{"video_id": 7, "segments": []}',
    '{"Video_Id": "x", "segments": []}',
    '{"video_id": "x"}',
    '{"video_id": "x", "segments": {}}',
    '{"video_id": "x", "segments": ""}',
    '{"video_id": "x", "segments": [null]}',
    '{"video_id": "x", "segments": [[]]}',
    '{"video_id": "x", "segments": [{"start": "1"}]}',
    '{"video_id": "x", "segments": [{"duration": NaN}]}',
    '{"video_id": "x", "segments": [{"start": true}]}',
    '{"video_id": "x", "segments": [{"text": 5}]}',
    '{"video_id": "x", "lang": ["pt"], "segments": []}',
    '{"video_id": "x", "segments": [],}',
]
EDGE_CASE_BODIES = [
    ' {"video_id": "x", "segments": []}\n',
    '{"segments": [{}, {"text": null, "duration": 1e1}], "extra": {"a": [1]}, "video_id": "\\u00e7\\ud83c\\udf0d"}',
]


def land_edge_case_tables(landing: Landing, seed: int = 0) -> None:
    generator = _EdgeCaseGenerator(seed)
    for table in (schemas.CHANNELS, schemas.COUNTRIES, schemas.WATCH_PHRASES):
        landing.land(table, getattr(generator, table.name)())
    for table in (
        schemas.SILVER,
        schemas.STATE,
        schemas.WATERMARKS,
        schemas.RUNS,
        schemas.TRANSCRIPT_FILES,
    ):
        generator.land_shuffled(landing, table, repeats=0)
    for table in (
        schemas.FEED_PAGES,
        schemas.VIDEO_RESOURCES,
        schemas.TRANSCRIPTS,
        schemas.STATE_CHANGES,
    ):
        generator.land_shuffled(landing, table, repeats=25)
    generator.land_shuffled(landing, schemas.METADATA_REQUESTS, repeats=10)


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.owners = {
            f"{self.choice('vVé')}{number}": self.choice(CHANNEL_IDS)
            for number in range(120)
        }

    def land_shuffled(
        self, landing: Landing, table: schemas.Table, repeats: int
    ) -> None:
        rows = getattr(self, table.name)()
        rows += self.choices(rows, k=repeats)
        self.shuffle(rows)
        for part in range(3):
            landing.land(table, rows[part::3])

    def mostly(self, value, *alternatives):
        return value if self.random() < 0.88 else self.choice(alternatives or [None])

    def some_videos(self, count: int) -> list[tuple[str, str]]:
        return self.sample(list(self.owners.items()), count)

    def time_text(self) -> str | None:
        timestamp = hour(
            self.choice([-553, -552, -24, 0, 12, 24, 48, 96, 120])
        ).replace(tzinfo=None)
        return self.mostly(
            timestamp.isoformat() + self.choice(["Z", "Z", ".5Z", "+00:00", "-03:00"]),
            *TIME_TEXTS,
        )

    def channels(self) -> list[dict]:
        settings = [
            ("a", "mundo", None, None, None, None),
            (
                "A",
                "mundo",
                30,
                3,
                ["cessar fogo total", "cessar fogo", "guerra", "guerra", "fogo"],
                True,
            ),
            (
                "b|1",
                "a/b=c %",
                0,
                9,
                [None, "", "Guerra", " acordo", "sanção", "a.*", "_", "lua mar"],
                True,
            ),
            ("ç", "007", 720, 0, [], True),
            ("", "", -5, 2, [None], True),
            ("off", "vazio", 60, 5, ["acordo"], False),
        ]
        return [
            dict(zip(schemas.CHANNELS.columns, (row[0], f"canal {row[0]}", *row[1:])))
            for row in settings
        ]

    def countries(self) -> list[dict]:
        matchable_rows = [
            ("alfa", "Alpha", "Álfa", "Norte"),
            ("beta", "Beta", None, "Sul"),
            ("gama", None, "Gama", None),
            ("delta", "Alpha", "Álfa", "Norte"),
            ("nova alfa", "Alpha", None, None),
            ("alfa norte", "North", "", "Outros / Global"),
            ("epsilon", "", None, ""),
            ("zeta", "Zeta", None, None),
        ]
        unmatchable_rows = [
            (name, "X", None, "Sul")
            for name in ("", " ", "Alfa", "béta", "alfa do norte", "al.a", "beta ")
        ]
        return [
            dict(zip(schemas.COUNTRIES.columns, row))
            for row in matchable_rows + unmatchable_rows
        ]

    def watch_phrases(self) -> list[dict]:
        phrases = [
            None,
            "",
            "de 12",
            "ALFA",
            " álfa ",
            "Nova de Alfa",
            "alfa alfa",
            "lua mar sol",
            "nunca dito",
        ]
        return [
            {"phrase_id": index, "phrase": phrase}
            for index, phrase in enumerate(phrases)
        ]

    def feed_pages(self) -> list[dict]:
        def make_entry(channel_id: str) -> dict | None:
            channel_video_ids = [
                video_id
                for video_id, owner in self.owners.items()
                if owner == channel_id
            ]
            details = {
                "video_id": self.mostly(
                    self.choice(channel_video_ids),
                    None,
                    *self.sample(list(self.owners), 2),
                )
            }
            snippet = {"published_at": self.time_text()}
            return self.mostly(
                {
                    "content_details": self.mostly(details),
                    "snippet": self.mostly(snippet),
                }
            )

        return [
            {
                "channel_id": channel_id,
                "polled_at": hour(24 * poll),
                "page_no": page_no,
                "entries": entries,
            }
            for channel_id in CHANNEL_IDS
            for poll in range(6)
            for page_no in self.mostly((1, 2), (2,), (1, 3), (1, 2, 3))
            for entries in [
                self.mostly([make_entry(channel_id) for _ in range(6)], None, [])
            ]
        ]

    def video_resources(self) -> list[dict]:
        def make_snippet() -> dict:
            return {
                "title": self.mostly(self.choice(RAW_TEXTS)),
                "description": self.choice([None, "🌍é" * 300, *RAW_TEXTS]),
                "published_at": self.time_text(),
                "tags": self.choice([None, [], [None], ["a,b", None, ""], ["guerra"]]),
                "category_id": self.mostly("25"),
                "default_audio_language": self.mostly("pt"),
                "live_broadcast_content": self.mostly(
                    "none", None, "live", "upcoming", "LIVE"
                ),
            }

        count_fields = ("view_count", "like_count", "comment_count")
        return [
            {
                "video_id": video_id,
                "channel_id": channel_id,
                "fetched_at": hour(fetch_index),
                "snippet": self.mostly(make_snippet()),
                "statistics": self.mostly(
                    {name: self.choice(COUNT_TEXTS) for name in count_fields}
                ),
                "content_details": self.mostly({"duration": self.choice(DURATIONS)}),
            }
            for video_id, channel_id in self.some_videos(112)
            for fetch_index in range(self.randint(1, 3))
        ]

    def segments(self, edge_case_times: list) -> list[dict | None]:
        segments = [
            {"text": self.choice(RAW_TEXTS), "start": 2.0 * index, "duration": 2.5}
            for index in range(4)
        ]
        override = self.choice(
            [
                {"start": self.choice(edge_case_times)},
                {"duration": self.choice(edge_case_times)},
                {"text": None},
            ]
        )
        segments[self.randrange(4)] |= self.choice([{}, {}, {}, override])
        return self.choice(
            [
                segments,
                segments,
                [{"text": SHORT_TRACK, "start": self.random(), "duration": 1.0}],
            ]
        )

    def transcripts(self) -> list[dict]:
        return [
            {
                "capture_id": capture_id,
                "video_id": video_id,
                "channel_id": self.mostly(channel_id, "other"),
                "fetched_at": hour(self.randrange(-8, 60) / 2)
                - timedelta(microseconds=self.mostly(0, 1)),
                "lang": self.choice(["pt", "pt", "pt", "pt-BR", "pt-BR", "PT", None]),
                "error": self.choice([None, None, None, "blocked", "Blocked"]),
                "segments": self.mostly(
                    self.segments([None, NAN, -1.0, 0.0, -0.0]), None, [], [None]
                ),
            }
            for capture_id, (video_id, channel_id) in enumerate(
                self.choices(list(self.owners.items()), k=300), -5
            )
        ]

    def transcript_files(self) -> list[dict]:
        documents = [
            {
                "video_id": video_id,
                "channel_id": self.mostly(channel_id),
                "lang": self.mostly("pt", "pt-BR", None),
            }
            | {"segments": self.segments([None, -1, 0])}
            for video_id, channel_id in self.choices(list(self.owners.items()), k=60)
        ]
        bodies = [
            json.dumps(document, indent=self.choice([None, 1]))
            for document in documents
        ]
        return [
            {
                "file_id": file_id,
                "landed_at": hour(self.choice([-0.001, 0, 24])),
                "body": body,
            }
            for file_id, body in enumerate(bodies + MALFORMED_BODIES + EDGE_CASE_BODIES)
        ]

    def silver_segments(self) -> list[dict]:
        positions = [*range(12), 62, 63, 64, 65, 4094, 4095, 4096, 4097, 9000, 2**40]
        return [
            {
                "video_id": video_id,
                "ordem": position,
                "texto_limpo": " ".join(
                    self.choices(WORDS, k=self.choice([1, 1, 2, 6]))
                ),
                "start": self.choice(
                    [0.0, 0.0625, 2.0, 30.0, 30.001, 32.0, 62.5, 86390.0, 86410.0]
                ),
                "duration": self.choice([0.0004, 2.0, 2.0625, 45.0]),
                "n_palavras": 1,
                "channel_id": channel_id,
                "dominio": domain,
                "dt": dt,
            }
            for video_id, channel_id in self.some_videos(100)
            for domain, dt in dict.fromkeys(
                (self.choice(DOMAINS), day(self.randint(-3, 0))) for _ in range(2)
            )
            for position in self.sample(positions, self.randint(1, len(positions)))
        ]

    def ingestion_state(self) -> list[dict]:
        return [
            {
                "video_id": video_id,
                "channel_id": channel_id,
                "dominio": self.choice(DOMAINS),
                "published_at": self.mostly(published_at),
                "title": self.mostly(self.choice(RAW_TEXTS)),
                "status": self.choice(
                    [
                        "INGESTED",
                        "INGESTED",
                        "INGESTED",
                        "FAILED",
                        "DISCOVERED",
                        "failed ",
                    ]
                ),
                "content_hash": self.choice([None, "stale", text_hash([SHORT_TRACK])]),
                "transcript_len": self.choice([None, 0, -1, 3, 7]),
                "error": self.choice(ERRORS),
                "discovered_at": hour(self.randrange(3)),
                "ingested_at": self.mostly(
                    published_at
                    + timedelta(seconds=self.choice([-0.5, 0, 86399.9, 86400, 9e5]))
                ),
                "attempts": self.choice([None, 0, 2]),
            }
            for video_id, channel_id in self.some_videos(100)
            for published_at in [
                hour(
                    -self.choice(
                        [0, 0.001, 72, 144.001, 168, 200, 340, 504, 505, 700, 1200]
                    )
                )
            ]
        ]

    def state_changes(self) -> list[dict]:
        return [
            {
                "change_id": change_id,
                "changed_at": hour(self.choice([-0.001, 0, 1, 24, 48])),
                "video_id": self.choice([video_id, f"new {video_id[-1]}"]),
                "kind": self.choice(
                    [
                        "DISCOVERED",
                        "INGESTED",
                        "INGESTED",
                        "FAILED",
                        "FAILED",
                        "ingested",
                    ]
                ),
                "channel_id": self.mostly(channel_id),
                "dominio": self.mostly(self.choice(DOMAINS)),
                "published_at": self.mostly(hour(change_id)),
                "title": self.mostly(f"title {change_id}"),
                "content_hash": self.mostly(f"hash {change_id}"),
                "transcript_len": self.mostly(change_id),
                "error": self.choice(ERRORS),
            }
            for change_id, (video_id, channel_id) in enumerate(
                self.choices(list(self.owners.items()), k=300), -5
            )
        ]

    def metadata_requests(self) -> list[dict]:
        videos = [{"video_id": str(number)} for number in range(101)]
        video_batches = [
            None,
            [],
            [None],
            [{"video_id": None}, *videos[:50]],
            videos[:30] * 2,
            videos,
        ]
        return [
            {
                "request_id": number,
                "requested_at": hour(7 * number),
                "videos": self.choice(video_batches),
            }
            for number in range(-20, 40)
        ]

    def channel_watermark(self) -> list[dict]:
        watermarks = [
            ("a", hour(-24), hour(1), 4),
            ("A", None, None, None),
            ("", hour(0), hour(1), 0),
        ]
        return [
            dict(zip(schemas.WATERMARKS.columns, row))
            for row in [*watermarks, ("removed", hour(0), None, 2**40)]
        ]

    def ingestion_runs(self) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "run_at": hour(
                    -168
                    - 24 * self.randrange(12)
                    - self.choice([-0.01, 0, 0.75, 1, 1.5, 2.5, 18])
                ),
                "canal": self.mostly("canal"),
                "channel_id": self.mostly(self.choice(CHANNEL_IDS[1:])),
                "dominio": self.mostly(self.choice(DOMAINS), None, "unknown"),
                **{
                    name: self.choice([None, 0, 1, 2**31 - 1])
                    for name in schemas.RUN_COUNTERS
                },
            }
            for run_id in range(-5, 170)
        ]
