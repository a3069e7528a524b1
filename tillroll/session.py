"""Spark session settings and shared working folders.

Jobs never pick a machine-local scratch folder: anything they write for
themselves (staging tables, checkpoints, stream state) goes below the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from measured sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect.

    ``master`` is left to ``spark-submit`` when not given.  ``checkpoint_dir``
    is applied only when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared checkpoint folder, from the session."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state")
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a compressed table and read back, so that it is computed once."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system the cluster uses for it."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the file system the cluster uses for it."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, hidden ones left out; empty if there is no such folder."""
    fs, hadoop_path = _fs_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(name for name in names if not name.startswith("."))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that others see only once it is complete."""
    folder = path.rpartition("/")[0]
    fs, draft = _fs_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, _fs_path(spark, path)[1]):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, hadoop_path = _fs_path(spark, path)
    stream = fs.open(hadoop_path)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return text
