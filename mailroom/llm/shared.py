"""Reading corpus tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(frame: DataFrame) -> DataFrame:
    """`frame`, computed once and stored in the checkpoint folder that all executors share."""
    _shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, name: str) -> DataFrame:
    """`frame`, written as a new Parquet table in the shared folder and read again."""
    path = f"{_shared_folder(frame.sparkSession)}/{name}-{uuid.uuid4().hex}.parquet"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (`spark.checkpoint.dir`).

    Only a plain local session, where driver and tasks are one process, gets a temporary folder when none is set; on a
    cluster a missing folder is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if context.master.split("[")[0] != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="corpus-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()
