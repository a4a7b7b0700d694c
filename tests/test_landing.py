"""Tests for importing landed JSON Lines and tracking discarded records. The corrupt records are synthetic."""

import json
import math

from airtime import schemas
from airtime.cli import main
from airtime.jobs.imports import import_tables
from airtime.schemas import LINEAGE, REJECTED_LINES, STATE
from airtime.sources.imported import ImportedFolder
from airtime.sources.tables import DataFolder
from airtime.streaming.landing import import_report, landing_import
from tests.builders import make_capture, day, make_page, make_resource, make_state_row
from tests.comparison import collect_rows, values


def to_json_line(row: dict) -> str:
    return json.dumps(row, default=lambda ts: ts.isoformat(), ensure_ascii=False)


def test_each_line_is_loaded_once_or_rejected_with_reason(lake, tmp_path):
    def write_partition(table: str, day_offset: int, *lines: str) -> None:
        partition_dir = tmp_path / "landed" / f"{table}.json" / f"dt={day(day_offset)}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "lines").write_text("\n".join(lines) + "\n")

    transcript = to_json_line(
        make_capture(
            1, "v", {"text": "Irã 🌍", "start": math.nan, "duration": 1.0}, None
        )
    )
    feed_page = to_json_line(make_page(1, ("v", 0)))
    resource = to_json_line(make_resource("v", 0, tags=["a", None, "b"]))
    corrupt_lines = [
        transcript[:60],
        transcript + " x",
        transcript + transcript,
        f"[{transcript}]",
        "",
        "null",
        to_json_line(make_capture(2, "w", lang=7)),
    ]
    corrupt_lines.append(transcript.replace('"capture_id": 1', '"capture_id": "one"'))
    write_partition(
        "transcripts",
        0,
        *corrupt_lines,
        transcript,
        transcript,
        to_json_line(make_capture(3, None)),
    )
    write_partition("feed_pages", 0, feed_page, feed_page[:-1])
    write_partition("video_resources", 0, resource[:30], resource)
    landing_import(lake, str(tmp_path / "landed")).catch_up()
    write_partition("transcripts", 1, transcript)
    for _ in range(2):
        main(
            ["import-landing", "--lake", lake.root, "--data", str(tmp_path / "landed")]
        )

    assert values(import_report(lake)) == [
        ("feed_pages", day(0), 2, 1, 0, 0, 1, 1),
        ("transcripts", day(0), 11, 8, 1, 1, 1, 2),
        ("transcripts", day(1), 1, 0, 0, 1, 0, 0),
        ("video_resources", day(0), 2, 1, 0, 0, 1, 3),
    ]
    malformed = values(lake.read(REJECTED_LINES).filter("reason = 'malformed'"), "line")
    assert malformed == sorted([*corrupt_lines, feed_page[:-1], resource[:30]])
    imported = ImportedFolder(lake.spark, lake.root)
    assert collect_rows(imported.read(schemas.FEED_PAGES)) == [make_page(1, ("v", 0))]
    ((first, second),) = (
        row["segments"] for row in collect_rows(imported.read(schemas.TRANSCRIPTS))
    )
    assert first["text"] == "Irã 🌍" and math.isnan(first["start"]) and second is None
    lineage = values(
        lake.read(LINEAGE)
        .groupBy("layer")
        .sum("rows_read", "rows_discarded", "rows_promoted")
    )
    assert lineage == [
        ("feed_pages", 2, 1, 1),
        ("transcripts", 12, 11, 1),
        ("video_resources", 2, 1, 1),
    ]


def test_imports_all_sources_in_single_scan(lake, tmp_path, written_plans):
    transcript = to_json_line(make_capture(1, "v", segments=None))
    feed_page = to_json_line(make_page(1, ("v", 0)))
    files = {
        "transcripts.json/dt=unknown/lines": [transcript, transcript, feed_page, ""],
        f"transcripts.json/dt={day(0)}/lines": [
            transcript,
            to_json_line(make_capture(1, "v", "same id")),
        ],
        f"feed_pages.json/dt={day(0)}/lines": [feed_page, "{", "{"],
        f"feed_pages.json/dt={day(0)}/nested/lines": ["not in a day's folder"],
    }
    for name, lines in files.items():
        file = tmp_path / "landed" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines) + "\n")
    landing_import(lake, str(tmp_path / "landed")).catch_up()

    assert values(import_report(lake)) == [
        ("feed_pages", day(0), 3, 2, 0, 0, 1, 1),
        ("transcripts", None, 4, 1, 1, 1, 1, 0),
        ("transcripts", day(0), 2, 0, 0, 1, 1, 1),
    ]
    assert values(lake.read(REJECTED_LINES), "line") == ["", "{", "{", feed_page]
    assert sum("Scan ExistingRDD" in plan for plan in written_plans) == 1


def test_table_import_rejects_truncated_and_incomplete_lines(spark, lake, tmp_path):
    line = to_json_line(make_state_row("v"))
    (tmp_path / f"{STATE.name}.json").write_text(f"{line[:20]}\n{line}\n{{}}\n")
    import_tables(lake, DataFolder(spark, str(tmp_path), "json"))
    assert values(lake.read(STATE), "video_id") == ["v"]
    assert values(lake.read(REJECTED_LINES), "reason", "line") == [
        ("incomplete", "{}"),
        ("malformed", line[:20]),
    ]
    assert values(lake.read(LINEAGE), "layer", "rows_discarded") == [(STATE.name, 2)]
