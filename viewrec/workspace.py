"""Where jobs keep intermediate results and outputs they create themselves.

Jobs that cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir`` -- a folder every executor can
reach.  On a local master with no such setting a private temporary folder
is created and registered as the checkpoint folder; on a cluster the setting
is required, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring one on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewrec-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like a checkpoint, but the plan runs a single time
    (an eager checkpoint of an uncached plan computes it twice), the copy is
    columnar, and later reads prune columns.  Retried or later stages read
    the same stored rows, so values derived from partition layout stay fixed.
    The copy is removed when the application's process ends, not earlier,
    because results are read from it lazily.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
