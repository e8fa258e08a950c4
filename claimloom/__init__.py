"""Spark jobs that turn raw health-insurance claims into study cohorts and analyses.

``sources`` reads and writes tables, ``functions`` holds column expressions, ``operators`` and
``models`` transform DataFrames, ``streaming`` updates tables incrementally as files arrive, and
``plans`` combines them into jobs that take a SparkSession and a data directory.
"""

__version__ = "0.1.0"
