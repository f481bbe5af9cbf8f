"""Spark session helpers.

``local_session`` builds a single-machine session for tests and timing runs.
``work_dir`` returns the shared folder jobs use for checkpoints and
intermediate tables: the cluster's ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Private work folder of a local session; Spark doesn't allow to set its own key once the session runs.
LOCAL_CONF = "phrasekit.work.dir"


def local_session(cores: int = 8, app: str = "phrasekit", shuffle_partitions: int | None = None) -> SparkSession:
    """A local[cores] session with AQE on, the web UI off and UTC time."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system
    folder. A local session without it gets a private temporary folder, which
    is then recorded in the session so every job of the run shares it.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_CONF, None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and intermediate tables"
        )
    path = tempfile.mkdtemp(prefix="phrasekit-")
    spark.conf.set(LOCAL_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the work folder for one run of one job."""
    base = work_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialized(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """The rows written once to the shared work folder and read back: for results that several steps read again.

    Unlike a cached table it needs no release and survives lost executors. Each value of ``by`` gets a folder of its own.
    """
    spark, path = df.sparkSession, new_work_path(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that the session can read; store errors are raised."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Python UDFs and ``applyInPandas`` functions are pickled by reference to
    their module, so workers must import ``phrasekit``. The package is zipped
    once per session on the driver and added with ``addPyFile``, which copies
    it to every executor.
    """
    if spark.conf.get("phrasekit.shipped", "false") == "true":
        return
    import shutil

    pkg = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="phrasekit-pkg-")
    archive = shutil.make_archive(os.path.join(out, "phrasekit"), "zip", os.path.dirname(pkg), "phrasekit")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("phrasekit.shipped", "true")
