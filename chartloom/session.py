"""Session construction and scratch-space resolution."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "chartloom",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    UTC is pinned because chart weeks and response days are UTC dates.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh temporary folder;
    a cluster session without a shared folder is a configuration error.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current.rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="chartloom-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/chartloom/{name}-{uuid.uuid4().hex}"


def stored(df, name: str = "table"):
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Later steps read stored columns, compressed and prunable, instead of
    computing them again, also after an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def complete_versions(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the complete ``version=N`` folders of a store, ascending."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


class Scratch:
    """Stored tables that serve one job: deleted at the end of the ``with`` block that made them."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def __enter__(self):
        return self

    def stored(self, df, name: str = "table"):
        self.paths.append(scratch_path(self.spark, name))
        df.write.parquet(self.paths[-1])
        return self.spark.read.schema(df.schema).parquet(self.paths[-1])

    def __exit__(self, *_):
        jvm = self.spark.sparkContext._jvm
        for path in self.paths:
            where = jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def ship_by_value() -> None:
    """Send this package's Python functions to workers by value.

    Pandas functions (stateful streaming) run in Python workers; pickling
    them by value means executors need no installed copy of the package.
    """
    import chartloom
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(chartloom)


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before iterative work (model fitting, graph rounds) so each pass
    reads stored rows instead of recomputing the whole plan, and lost
    executors never force a recomputation from the sources.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
