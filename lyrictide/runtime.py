"""Spark runtime helpers: session setup, shared storage and size limits."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Default size limits. Override each with the session config ``spark.lyrictide.<name>``.
SIZE_LIMITS = {
    "broadcastRows": 500_000,
    "broadcastBytes": 64 << 20,
    "blockBytes": 32 << 20,
    "taskRows": 500_000,
}

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams create checkpoints in every micro-batch, so let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default codegen cache is too small for these jobs and causes repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Counts compress well but are expensive to stem and pack, so even small shuffles need all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Recording a call site for every column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's default config, extended or overridden by ``options``."""
    builder = SparkSession.builder.appName("lyrictide")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_OPTIONS | (options or {})).getOrCreate()


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return a size limit from the session config, falling back to ``SIZE_LIMITS``."""
    return int(spark.conf.get(f"spark.lyrictide.{name}", str(SIZE_LIMITS[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the tasks needed to group or sort ``n_rows`` narrow rows in bounded memory."""
    return max(
        spark.sparkContext.defaultParallelism,
        -(-n_rows // get_size_limit(spark, "taskRows")),
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a folder until the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="lyrictide-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/lyrictide-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def is_broadcastable(df: DataFrame, n_rows: int | None = None) -> bool:
    """Check whether a narrow DataFrame can be broadcast; count it unless ``n_rows`` is given."""
    n_rows = df.count() if n_rows is None else n_rows
    return n_rows <= get_size_limit(df.sparkSession, "broadcastRows")


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise return it unchanged."""
    return F.broadcast(df) if is_broadcastable(df, n_rows) else df
