"""Tests that corpus queries match their reference SQL on the sample documents."""

import duckdb
import pyarrow as pa
import pytest

from airtime.llm.queries import near_duplicates, passage_dedup
from airtime.llm.statements import NEAR_DUPLICATES_SQL, PASSAGE_DEDUP_SQL
from tests.comparison import assert_same_rows, collect_rows

STATEMENTS = {passage_dedup: PASSAGE_DEDUP_SQL, near_duplicates: NEAR_DUPLICATES_SQL}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        assert_same_rows(
            collect_rows(query(spark, data_dir)),
            pa.table(db.sql(STATEMENTS[query])).to_pylist(),
        )
