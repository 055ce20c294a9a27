"""rankstats: word-frequency and movie-rating analytics as Spark DataFrame jobs.

The package is layered:

* ``rankstats.functions``  -- column expressions (tokenizers, field cleaning, text formats);
* ``rankstats.sources``    -- readers for the landed tables, sinks, and the shared work folder;
* ``rankstats.operators``  -- reusable DataFrame -> DataFrame steps (counting, ranking, sharding,
  rating statistics, approximate aggregates);
* ``rankstats.plans``      -- end-to-end jobs, each taking a SparkSession and the folder that holds
  the input tables;
* ``rankstats.streaming``  -- Structured Streaming versions of the ingest and counting jobs.

Everything runs as built-in Spark expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and aggregates partially on the map side.
"""

__version__ = "0.1.0"
