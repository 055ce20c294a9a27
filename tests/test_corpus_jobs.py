"""Corpus jobs against their DuckDB statements, on the small tables and on the odd tables."""

from __future__ import annotations

import pytest

from rankstats.plans import corpus as C
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark, table_dir

CASES = [
    (C.word_count, C.WORD_COUNT_SQL),
    (C.word_count_whitespace, C.WORD_COUNT_WHITESPACE_SQL),
    (C.tokenize_alpha, C.TOKENIZE_ALPHA_SQL),
    (C.tokenize_whitespace, C.TOKENIZE_WHITESPACE_SQL),
    (C.word_count_per_corpus, C.WORD_COUNT_PER_CORPUS_SQL),
    (C.corpus_line_count, C.CORPUS_LINE_COUNT_SQL),
    (C.corpus_stats, C.CORPUS_STATS_SQL),
    (C.word_length_histogram, C.WORD_LENGTH_HISTOGRAM_SQL),
    (C.tokenizer_comparison, C.TOKENIZER_COMPARISON_SQL),
    (C.repeated_lines, C.REPEATED_LINES_SQL),
    (C.word_document_frequency, C.WORD_DOCUMENT_FREQUENCY_SQL),
    (C.rare_words, C.RARE_WORDS_SQL),
    (C.non_ascii_tokens, C.NON_ASCII_TOKENS_SQL),
    (C.top_k_words, C.TOP_K_WORDS_SQL),
    (C.case_folded_top_k_words, C.CASE_FOLDED_TOP_K_WORDS_SQL),
    (C.top_k_words_per_corpus, C.TOP_K_WORDS_PER_CORPUS_SQL),
    (C.top_k_words_first_seen, C.TOP_K_WORDS_FIRST_SEEN_SQL),
    (C.top100_words, C.TOP100_WORDS_SQL),
    (C.top100_long_words, C.TOP100_LONG_WORDS_SQL),
    (C.word_count_pairs_export, C.WORD_COUNT_PAIRS_EXPORT_SQL),
    (C.load_corpus_table, C.LOAD_CORPUS_TABLE_SQL),
    (C.top100_tokens, C.TOP100_TOKENS_SQL),
    (C.top100_long_tokens, C.TOP100_LONG_TOKENS_SQL),
    (C.token_top100_reports, C.TOKEN_TOP100_REPORTS_SQL),
    (C.vocabulary_by_word, C.VOCABULARY_BY_WORD_SQL),
    (C.word_frequency_bands, C.WORD_FREQUENCY_BANDS_SQL),
    (C.top_k_phrases, C.TOP_K_PHRASES_SQL),
    (C.distinctive_words, C.DISTINCTIVE_WORDS_SQL),
    (C.word_count_by_line_length, C.WORD_COUNT_BY_LINE_LENGTH_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, dataset, job, sql):
    got = rows_of_spark(job(spark, table_dir(dataset)))
    want = rows_of_duck(duck(dataset), sql)
    assert_same_rows(got, want)
