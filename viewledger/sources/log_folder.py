"""Readers and writers for the folder of daily JSON logs.

Each day is one entry named ``YYYYMMDD.json``: a file, or a folder of part files when the day
is too large for one writer or arrives incrementally. The date is stored only in that name.

Files are read as text and parsed by ``operators.json_lines``. Spark's JSON reader is too
permissive: it accepts trailing content after an object and expands arrays into multiple records.
"""

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    md5,
    substring_index,
    when,
)

from viewledger import schema
from viewledger.functions.dates import parse_file_date
from viewledger.sources.file_stream import create_file_stream_reader
from viewledger.sources.filesystem import FileSystem, escape_glob
from viewledger.sources.frames import create_small_df
from viewledger.workspace import generate_unique_id

_DAILY_FILE_GLOB = "[0-9]" * 8 + ".json"
_LINES_SCHEMA = "file_name string, line_text string"


def _with_file_name(text_df: DataFrame, folder: str) -> DataFrame:
    """Tag each line with the name of the top-level entry in ``folder`` that it came from."""
    depth = (
        FileSystem(text_df.sparkSession, folder).qualified(f"{folder}/entry").count("/")
        + 1
    )
    entry_name = substring_index(
        substring_index("_metadata.file_path", "/", depth), "/", -1
    )
    return text_df.select(
        entry_name.alias("file_name"), col("value").alias("line_text")
    )


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a log folder, which may be empty but must exist."""
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(folder)
    return fs.names(folder)


def read_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Read ``file_name`` and ``line_text`` from the named entries in a single scan."""
    if not names:
        return create_small_df(spark, [], _LINES_SCHEMA)
    return _with_file_name(
        spark.read.text([escape_glob(f"{folder}/{name}") for name in names]), folder
    )


def read_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of every entry matching ``YYYYMMDD.json``. Other entries are not opened."""
    names = [
        name
        for name in list_entries(spark, folder)
        if fnmatchcase(name, _DAILY_FILE_GLOB)
    ]
    return read_files(spark, folder, names)


def read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of every entry, including those with invalid names, for auditing."""
    lines_df = read_files(spark, folder, list_entries(spark, folder))
    # Spark percent-encodes paths, which only affects names that don't match the daily pattern.
    return lines_df.withColumn(
        "file_name", expr("url_decode(replace(file_name, '+', '%2B'))")
    )


def stream_daily_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of daily files. Late data arrives as additional part files."""
    text_df = create_file_stream_reader(spark, files_per_batch).text(
        f"{escape_glob(folder)}/{_DAILY_FILE_GLOB}"
    )
    return _with_file_name(text_df, folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name`` and ``landed_at`` (UTC) for every entry, including empty ones."""
    fs = FileSystem(spark, folder)
    rows = [
        (name, fs.modified_at(f"{folder}/{name}"))
        for name in list_entries(spark, folder)
    ]
    return create_small_df(spark, rows, schema.LOG_FILES)


def write_lines(lines_df: DataFrame, staging_dir: str, *outer_partitions: str) -> None:
    """Write lines as text partitioned by ``file_name``, ready for ``move_into_folder``.

    Invalid file names can contain arbitrary characters, so they are replaced with a hash.
    Readers strip a byte-order mark (BOM) at the start of a file, so a line that begins with
    one is prefixed with a space to make it parse the same way at any position in the file.
    """
    file_name = col("file_name")
    line_text = col("line_text")
    file_name = when(
        isnull(parse_file_date()), concat(lit("stray-"), md5(file_name))
    ).otherwise(file_name)
    line_text = when(
        line_text.startswith("\ufeff"), concat(lit(" "), line_text)
    ).otherwise(line_text)
    writer = lines_df.select(
        *outer_partitions, file_name.alias("file_name"), line_text.alias("line_text")
    ).write
    writer.partitionBy(*outer_partitions, "file_name").text(staging_dir)


def move_into_folder(spark: SparkSession, staging_dir: str, folder: str) -> None:
    """Move the staged output of ``write_lines`` into a log folder."""
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    for partition in fs.names(staging_dir):
        entry_name = partition.removeprefix("file_name=")
        fs.merge(
            f"{staging_dir}/{partition}",
            f"{folder}/{entry_name}",
            prefix=f"{generate_unique_id()}-",
        )


def restore_lines(lines_df: DataFrame, folder: str) -> None:
    """Restore archived lines to a log folder for reprocessing.

    Each task writes its own part file per day, so no shuffle is needed.
    """
    staging_dir = f"{folder}/_staging/{generate_unique_id()}"
    write_lines(lines_df, staging_dir)
    move_into_folder(lines_df.sparkSession, staging_dir, folder)
