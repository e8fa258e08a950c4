"""Predefined jobs.

A job takes a SparkSession and a data folder (see ``sources.folder``) and returns a DataFrame. Jobs
that write tables also take ``out_dir``; without it they write under the shared scratch folder.
Cohort jobs take a ``design``. The jobs in ``delivery`` read CSV files instead of a data folder.

``sql`` contains plain SQL reference implementations that the tests compare the jobs against.
"""
