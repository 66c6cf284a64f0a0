"""Plain text files."""

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path) -> DataFrame:
    """One row ``value`` per line of a file, folder or glob.

    Line ends (LF, CR or CRLF) are consumed by the reader, a UTF-8 byte-order
    mark at the start of a file is dropped, and invalid bytes become U+FFFD.
    """
    return spark.read.text(path)
