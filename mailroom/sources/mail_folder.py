"""Mail folders: one mail per file, read whole.

A folder ingest reads only the top-level files of the folder. Files in
subfolders and hidden files (names starting with ``_`` or ``.``) are
skipped; empty files are read as empty mails.

Two forms of a folder are supported:

* a real folder on any Hadoop file system (:func:`read_mail_folder`);
* a file listing table with ``path`` (relative to the folder) and
  ``content`` columns, such as an archive already packed into Parquet
  (:func:`top_level_files`). At large scale this is the preferred form:
  it avoids listing and opening millions of small files.
"""

from __future__ import annotations

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Why a listed file is not read; null for a file that is read.
SUBFOLDER = "subfolder"
HIDDEN = "hidden"


def skip_reason(relative_path: Column) -> Column:
    """``'subfolder'`` for a path with ``/``, else ``'hidden'`` for a ``_`` or ``.`` name, else null."""
    return F.when(relative_path.contains("/"), F.lit(SUBFOLDER)).when(
        relative_path.startswith("_") | relative_path.startswith("."), F.lit(HIDDEN)
    )


def top_level_files(files: DataFrame, path_col: str = "path") -> DataFrame:
    """The rows of a file listing that a folder ingest reads."""
    return files.where(skip_reason(F.col(path_col)).isNull())


def skipped_files(files: DataFrame, path_col: str = "path") -> DataFrame:
    """The rows of a file listing that a folder ingest skips, with the reason."""
    reason = skip_reason(F.col(path_col))
    return files.where(reason.isNotNull()).select(F.col(path_col).alias("path"), reason.alias("reason"))


# The columns of a file scan; any other comes from subfolders that are named like partitions.
_FILE_COLUMNS = {"path", "modificationTime", "length", "content"}


def _visible_files(spark: SparkSession, folder: str) -> DataFrame:
    """A scan of the files of ``folder`` whose names do not hide them, and of subfolders only where it must.

    Spark takes a subfolder named ``key=value`` for a partition, which hides
    the files beside it. Only such a folder is listed with all subfolders.
    """

    def scan(**options: str) -> DataFrame:
        return spark.read.format("binaryFile").options(pathGlobFilter="[!_.]*", **options).load(folder)

    try:
        flat = scan()
        if set(flat.columns) == _FILE_COLUMNS:
            return flat
    except SparkRuntimeException as error:
        if error.getCondition() != "CONFLICTING_DIRECTORY_STRUCTURES":
            raise
    return scan(recursiveFileLookup="true")


def _listed(scan: DataFrame) -> DataFrame:
    """The files that a scan lists, as ``uri``. The names stay in the JVM: fetched one by one, millions would take minutes."""
    spark, jvm = scan.sparkSession, scan.sparkSession._jvm
    names = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(scan._jdf.inputFiles())
    return DataFrame(spark._jsparkSession.createDataset(names, jvm.org.apache.spark.sql.Encoders.STRING()).toDF(), spark).toDF("uri")


def _depth(uri: Column) -> Column:
    return F.size(F.array_remove(F.split(uri, "/"), ""))


def read_mail_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the top-level files of ``folder`` whole: one row (path, content) per file.

    ``path`` is the file's name. Hidden files and files in subfolders,
    whatever these are called, are not opened. Bytes that are not valid
    UTF-8 become U+FFFD. Spark's file sources skip files of zero bytes, so
    names that the scan lists but does not read are added as empty mails.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()
    top_level = _depth(F.col("uri")) == _depth(F.lit(root)) + 1
    name = F.substring_index("path", "/", -1).alias("path")

    scan = _visible_files(spark, folder)
    files = scan.select("*", F.col("_metadata.file_path").alias("uri")).where(top_level)
    read = files.select(name, F.make_valid_utf8(F.col("content").cast("string")).alias("content"))

    # A listing is percent-encoded, but for the plus sign.
    listed = _listed(scan).where(top_level)
    listed = listed.withColumn("path", F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))))
    empty = listed.select(name).join(files.select(name), "path", "left_anti")
    return read.unionByName(empty.withColumn("content", F.lit("")))


# DuckDB statement of the skip rules over the listing table ``mail_files``.
SKIPPED_FILES_SQL = r"""
SELECT path, CASE WHEN path LIKE '%/%' THEN 'subfolder' ELSE 'hidden' END AS reason
FROM mail_files
WHERE path LIKE '%/%' OR path LIKE '.%' OR path LIKE '\_%' ESCAPE '\'
"""
