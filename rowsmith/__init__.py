"""rowsmith: turn raw Q&A-site dump tables into profiled, cleaned, published Parquet.

The library is a set of PySpark DataFrame functions. Readers declare their schemas,
operators take DataFrames and column names and return lazy DataFrames, and only the
jobs in ``rowsmith.plans`` and ``rowsmith.streaming`` start Spark actions (writes and
verification counts).

Subpackages:

* ``functions`` - column expressions: text normalization, strict and lenient parsing,
  UTC calendar helpers, XML line tests.
* ``sources``   - table readers with declared schemas, the line-based XML dump reader,
  and the Parquet publish / read-back pair.
* ``operators`` - profiling, quality checks, duplicates, approximate sketches, award
  statistics and change-feed merging.
* ``plans``     - end-to-end jobs and the named reports built from the operators.
* ``streaming`` - Structured Streaming versions of ingestion, merging and daily counts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
