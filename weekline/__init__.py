"""weekline: load, refresh and analyse periodic indicator data with Spark.

The library reads landed feed files and attribute sheets, cleans and validates
them, detects new and revised rows, upserts them in batch or as a stream, and
answers report questions over the stored tables. Every job is a Spark DataFrame
plan; see the README for the list of jobs.
"""

__version__ = "0.1.0"
