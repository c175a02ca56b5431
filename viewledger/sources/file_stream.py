"""Structured Streaming file source configuration."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark ignores files more than a week older than the newest file it has seen,
# which would drop late-arriving files.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, however late it arrives."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
