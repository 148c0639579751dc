"""Queries that run each file reader against an extract."""

from pyspark.sql import DataFrame, SparkSession
from tillhouse.sources.extract import Extract
