"""Reading the stored tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside one folder. The
readers only declare the scan; Catalyst prunes columns and pushes filters down to
it, so callers select what they need after reading.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Table names this library reads.
ARTICLES = "articles"
ARTICLE_EVENTS = "article_events"
ARTICLE_INSERTS = "article_inserts"
SUBMISSIONS = "submissions"
CORPUS = "corpus"
CORPUS_FILES = "corpus_files"
LOOKUPS = "lookups"
EXTRACT_MARKS = "extract_marks"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_directory(path: str) -> bool:
    """True when the path names a folder.

    Checked with pyarrow where it knows the file system; a scheme it does not
    know (such as Hadoop's s3a) is taken to be a folder, as Spark tables are.
    """
    import pyarrow as pa
    import pyarrow.fs as pafs
    local = path[len("file:"):] if path.startswith("file:") else path
    try:
        fs, inner = pafs.FileSystem.from_uri(local) if "://" in local else (pafs.LocalFileSystem(), local)
        return fs.get_file_info(inner).type == pafs.FileType.Directory
    except (pa.ArrowException, ValueError, OSError):
        return True


def has_files(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at the path; other failures to read it are raised."""
    try:
        return not spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path").isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def read_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream: new files are new rows.

    A single file is watched through its folder, limited to that file name.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as an append-only file stream."""
    return read_file_stream(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARTICLES)


def article_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARTICLE_EVENTS)


def article_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARTICLE_INSERTS)


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBMISSIONS)


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS)


def corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS_FILES)


def lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUPS)


def extract_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXTRACT_MARKS)
