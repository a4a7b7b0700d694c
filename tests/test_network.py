"""Test the graph queries against their mathematical definitions."""

import itertools

import pytest

from airtime.queries import network
from airtime.schemas import CHANNELS, COUNTRIES, SILVER
from tests.builders import countries, read_stored_rows
from tests.comparison import assert_same_rows, collect_rows, values


def test_unmentioned_countries_do_not_affect_results(spark, odd_dir, landing):
    for table in (CHANNELS, COUNTRIES, SILVER):
        landing.land(table, read_stored_rows(odd_dir, table))
    landing.land(
        COUNTRIES,
        countries(
            *("zz" + "".join(name) for name in itertools.product("abcdefg", repeat=4))
        ),
    )
    for query in (
        network.country_centrality,
        network.bloc_inference,
        network.country_communities,
    ):
        assert_same_rows(
            collect_rows(query(spark, landing.root)),
            collect_rows(query(spark, odd_dir)),
        )
