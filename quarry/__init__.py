"""quarry: batch and streaming analytics jobs written as PySpark DataFrame operators.

Subpackages:

* ``sources``   -- loaders that turn raw tables and text files into typed DataFrames.
* ``functions`` -- column expressions and constants shared by the operators.
* ``operators`` -- DataFrame-to-DataFrame building blocks (joins, aggregates, clustering, ...).
* ``plans``     -- whole jobs: each reads the input tables from a folder and returns a result.
* ``streaming`` -- Structured Streaming versions of the jobs that keep results up to date.
"""

__version__ = "0.1.0"
