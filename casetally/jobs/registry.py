"""Import the case registry from its source database."""

from pyspark.sql import DataFrame, SparkSession

from casetally.functions.dates import parse_day_first_midnight
from casetally.sources.parquet import store

REGISTRY_TABLE = "BASE CND"
