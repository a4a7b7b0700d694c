"""Tests for the CLI and configuration file parsing."""

import json
from pathlib import Path

import pytest

from airtime import schemas
from airtime.cli import main
from airtime.plans import reports
from airtime.settings import Settings
from airtime.sources.config_file import read_configuration
from tests.builders import (
    make_capture,
    make_channel,
    countries,
    make_page,
    make_resource,
)
from tests.comparison import values

EXAMPLE_CONFIG_PATH = str(Path(__file__).parent.parent / "examples" / "channels.yaml")


def test_builds_both_dashboards_from_landing_json(spark, tmp_path, capsys):
    channel_id = "UC-example-morning-news"
    source_rows = {
        schemas.FEED_PAGES.name: make_page(2, ("v", 1), channel_id=channel_id),
        schemas.VIDEO_RESOURCES.name: make_resource("v", 1, channel_id),
        schemas.TRANSCRIPTS.name: make_capture(
            3, "v", "Acordo entre Irã e Índia", "O Irã assina", channel_id=channel_id
        ),
    }
    for name, row in source_rows.items():
        (tmp_path / f"{name}.json").write_text(
            json.dumps(row, default=lambda ts: ts.isoformat())
        )
    lake_args = ["--lake", str(tmp_path / "lake")]
    output_dir = tmp_path / "out"
    job_args = [
        *lake_args,
        "--data",
        str(tmp_path),
        "--format",
        "json",
        "--config",
        EXAMPLE_CONFIG_PATH,
    ]

    main(["cycle", *job_args, "--as-of", "2025-03-11"])
    assert "|INGESTED|     1|" in capsys.readouterr().out
    main(["analytics-page", *job_args, "--out", str(output_dir)])
    headlines = (
        spark.read.parquet(str(output_dir / "headlines.parquet"))
        .filter("has_gold")
        .drop("updated_label")
    )
    assert values(headlines) == [
        ("geopolitica", True, 3, "Oriente Médio / Eixo", "Irã", "Índia", "Irã")
    ]
    main(
        [
            "operations-page",
            *lake_args,
            "--as-of",
            "2025-03-11T05:30:00+03:00",
            "--headings",
        ]
    )
    stdout = capsys.readouterr().out
    assert "150|      2 h| check|" in stdout and "|Tentativas|" in stdout


def test_separate_channel_runs_with_same_as_of_time_are_queryable(
    spark, lake, landing, tmp_path
):
    landing.land(schemas.COUNTRIES, countries("alfa", "beta"))
    for index, name in enumerate(("alfa", "beta")):
        landing.land(schemas.CHANNELS, [make_channel(name)])
        landing.land(schemas.FEED_PAGES, [make_page(2, (name, 1), channel_id=name)])
        landing.land(schemas.VIDEO_RESOURCES, [make_resource(name, 1, name)])
        landing.land(
            schemas.TRANSCRIPTS,
            [make_capture(index, name, *[f"Guerra em {name}"] * (1 + 2 * index))],
        )
    job_args = ["--lake", lake.root, "--data", landing.root]
    for channel_args in (["--channels", "alfa"], ["--channels", "beta"], []):
        main(["cycle", *job_args, "--as-of", "2025-03-11", *channel_args])
    assert values(lake.read(schemas.RUNS), "run_id", "channel_id", "ingeridos") == [
        (1, "alfa", 1),
        (2, "beta", 1),
    ]
    main(["query", "share_of_voice", *job_args, "--out", str(tmp_path / "out")])
    shares = spark.read.parquet(str(tmp_path / "out" / "share_of_voice.parquet"))
    assert values(shares, "pais", "share") == [
        ("alfa", pytest.approx(0.25)),
        ("beta", pytest.approx(0.75)),
    ]
    assert lake.snapshot().version == 2


def test_status_is_read_only(spark, tmp_path, capsys):
    main(["status", "--lake", str(tmp_path)])
    assert "|status|videos|" in capsys.readouterr().out
    assert list(tmp_path.iterdir()) == []


def test_query_exports_all_rows(spark, data_dir, tmp_path):
    main(["query", "watermark_board", "--data", data_dir, "--out", str(tmp_path)])
    watermarks = spark.read.parquet(f"{data_dir}/channel_watermark.parquet")
    assert (
        spark.read.parquet(str(tmp_path / "watermark_board.parquet")).count()
        == watermarks.count()
    )


def test_reads_settings_and_countries_from_config_file(spark, tmp_path):
    global_settings = {
        "idiomas_legenda": ["es"],
        "janela_descoberta_dias": 7,
        "unknown": 1,
    }
    document = {
        "canais": [make_channel(nota="x")],
        "paises": [{"pais": "peru"}],
        "global": global_settings,
    }
    (tmp_path / "config.json").write_text(json.dumps(document))
    config = read_configuration(spark, str(tmp_path / "config.json"))
    assert config.settings == Settings(languages=("es",), look_back_days=7)
    assert values(config.countries) == [("peru", None, None, None)]


@pytest.mark.parametrize(
    ("channels", "fault"),
    [([make_channel(), make_channel()], "twice"), ([make_channel(nome=None)], "lacks")],
)
def test_rejects_invalid_config_file(spark, tmp_path, channels, fault):
    (tmp_path / "config.json").write_text(json.dumps({"canais": channels}))
    with pytest.raises(ValueError, match=fault):
        read_configuration(spark, str(tmp_path / "config.json"))


def test_default_countries_populate_blocs_and_ranking(spark):
    counts = {"russia": 5, "brasil": 2, "eua": 3, "estados unidos": 4, "paquistao": 1}
    mentions = schemas.GOLD_MENTIONS.of(
        spark,
        [
            {"dominio": "d", "pais": country, "mencoes": n}
            for country, n in counts.items()
        ],
    )
    countries = read_configuration(spark, EXAMPLE_CONFIG_PATH).countries
    blocs = values(reports.bloc_mentions(mentions, countries), "bloco", "mencoes")
    assert blocs == [("BRICS+", 7), ("OTAN / Ocidente", 7), ("Outros / Global", 1)]
    ranking = values(
        reports.country_ranking(mentions, countries), "position", "pais_pt"
    )
    assert ranking == [(1, "Brasil"), (2, "Eua"), (3, "EUA"), (4, "Rússia")]
