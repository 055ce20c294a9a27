"""Single-step jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from rankstats.plans import steps as T
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark, table_dir

CASES = [
    (T.scan_text, T.SCAN_TEXT_SQL),
    (T.scan_csv_header, T.SCAN_CSV_HEADER_SQL),
    (T.scan_csv_positional, T.SCAN_CSV_POSITIONAL_SQL),
    (T.scan_count_pairs, T.SCAN_COUNT_PAIRS_SQL),
    (T.cast_rating, T.CAST_RATING_SQL),
    (T.filter_word_length, T.FILTER_WORD_LENGTH_SQL),
    (T.filter_thresholds, T.FILTER_THRESHOLDS_SQL),
    (T.drop_null_rows, T.DROP_NULL_ROWS_SQL),
    (T.token_count_table, T.TOKEN_COUNT_TABLE_SQL),
    (T.preview_rows, T.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, dataset, job, sql):
    assert_same_rows(rows_of_spark(job(spark, table_dir(dataset))), rows_of_duck(duck(dataset), sql))
