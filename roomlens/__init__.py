"""roomlens: rental-listing text and neighbourhood market analytics on Spark.

The package turns a monthly scraped listing feed, neighbourhood outline
vertices and a few small reference tables (area recodes, a sentiment lexicon
and a stop-word list) into per-listing text features, neighbourhood text
profiles, word counts and market reports.  Every job is a DataFrame plan made
of built-in Spark expressions; the few small reference tables are checked for
size before they are broadcast or folded into an expression.

Layout:

* ``sources``   - table names, readers for the raw feed files and writers.
* ``functions`` - column expressions: money and flag parsing, text cleaning,
  counting and the small-table lookups.
* ``operators`` - reusable DataFrame operators: newest row per key, sole-value
  aggregates, min-max scaling, bounded broadcasts and salted joins, TF-IDF and
  lexicon sentiment.
* ``plans``     - the query plans behind the reports and tables.
* ``streaming`` - Structured Streaming versions of the feed jobs.
* ``jobs``      - one entry point per query, taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
