"""Whole jobs.  Each public function takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns the result DataFrame.  The ``*_SQL`` constants
beside them state the same results in plain SQL over the raw tables; the tests run
them in DuckDB as an independent check."""
