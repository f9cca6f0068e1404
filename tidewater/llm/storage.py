"""Landing intermediate tables and files on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import prepare, work_dir

# Arrow batches are cut by bytes as well as by rows, so a run of very long
# texts cannot fill a Python worker.
BATCH_BYTES = "16m"


def begin(spark: SparkSession) -> SparkSession:
    """Prepare ``spark`` for the operators of this package."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return prepare(spark)


def land(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back, so
    that later steps start from files instead of recomputing it."""
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, job: str) -> str:
    """URI of a fresh folder for files written by executors."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(work_dir(spark, job))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()
