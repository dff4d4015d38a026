"""One entry point per query: ``job(spark, data_dir, **parameters) -> DataFrame``.

``data_dir`` is a folder of ``<table>.parquet`` data sets (see ``sources.tables``).
Parameters have defaults so every job can run unattended; defaults that name an
area are derived from the data (the busiest areas), never hard-coded.
"""
