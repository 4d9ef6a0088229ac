"""Vendor file naming conventions and the object store prefix for each pipeline stage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from adloom.functions.paths import path_matches
from adloom.operators.archives import ARCHIVE_SUFFIX
from adloom.sources.tables import read_input

NAME_PREFIX = "actions_"
ACTION_FILE_SUFFIX = ".csv"

INBOX_PREFIX = "inbox/"
STAGING_PREFIX = "staging/"
LANDED_PREFIX = "staging/zipped/"
ARCHIVE_PREFIX = "staging/archive/"
FLAT_PREFIX = "staging/flat/"
LAKE_PREFIX = "lake/"


def is_archive(prefix: str = INBOX_PREFIX + NAME_PREFIX) -> Column:
    """Check whether ``path`` refers to an action archive. The suffix need not be preceded by a dot."""
    return path_matches(col("path"), prefix, ARCHIVE_SUFFIX)


def load_inbox_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the action archives from the ``inbox_files`` input table in ``data_dir``."""
    return read_input(spark, data_dir, "inbox_files").filter(is_archive())
