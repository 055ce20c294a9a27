"""Readers for the landed tables, sinks for results, and the shared work folder."""

from rankstats.sources.tables import (
    REVIEWS_SCHEMA,
    MOVIES_SCHEMA,
    CORPUS_LINES_SCHEMA,
    COUNT_PAIR_LINES_SCHEMA,
    read_reviews,
    read_movies,
    read_corpus_lines,
    read_count_pair_lines,
    read_text_files,
    read_csv_with_header,
    read_csv_positional,
    read_count_pair_files,
)
from rankstats.sources.storage import shared_root, run_folder, materialize
from rankstats.sources.sinks import (
    write_text_lines,
    write_single_text_file,
    write_csv_report,
    save_table,
    drop_tables,
)

__all__ = [
    "REVIEWS_SCHEMA",
    "MOVIES_SCHEMA",
    "CORPUS_LINES_SCHEMA",
    "COUNT_PAIR_LINES_SCHEMA",
    "read_reviews",
    "read_movies",
    "read_corpus_lines",
    "read_count_pair_lines",
    "read_text_files",
    "read_csv_with_header",
    "read_csv_positional",
    "read_count_pair_files",
    "shared_root",
    "run_folder",
    "materialize",
    "write_text_lines",
    "write_single_text_file",
    "write_csv_report",
    "save_table",
    "drop_tables",
]
