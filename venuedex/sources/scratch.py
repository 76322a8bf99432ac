"""Persist intermediate results to shared cluster storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from venuedex.session import clone_session, get_shuffle_partitions
from venuedex.sources.files import TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = TemporaryFolder(spark, tempfile.gettempdir()).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that lasts until the application ends."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark)).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Iterative code uses this instead of ``checkpoint``: a table gives the optimizer accurate size statistics,
    whereas a checkpoint inherits an estimate that every subsequent join multiplies.
    """
    return _write_table(df, create_scratch_folder(df.sparkSession))


def with_min_shuffle_partitions(df: DataFrame, min_partitions: int) -> DataFrame:
    """Return the DataFrame computed with at least ``min_partitions`` partitions in each planned shuffle.

    Repartitioning by key would send a hot key's rows to one task before partial aggregation. Instead, if the session
    has too few shuffle partitions, a cloned session materializes the result to Parquet. Other queries are unaffected.
    """
    spark = df.sparkSession
    if min_partitions <= get_shuffle_partitions(spark):
        return df
    empty_df = clone_session(spark, min_partitions).range(1).drop("id").limit(0)
    path = f"{create_scratch_folder(spark)}/rows"
    # A union runs in the session of its left DataFrame.
    empty_df.unionByName(df, allowMissingColumns=True).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class RollingScratchTable:
    """A scratch table that is rewritten on each iteration, with at most two versions on disk at a time."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Write the next version, then delete the previous one.

        ``df`` may depend on the previous version, but that version must not be read after this call.
        """
        folder = TemporaryFolder(df.sparkSession, get_checkpoint_dir(df.sparkSession))
        materialized_df = _write_table(df, folder.path)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return materialized_df


def _write_table(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
