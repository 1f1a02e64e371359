"""Job-scoped intermediate tables, stored in the shared folder to survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from lyrictide.runtime import new_work_folder
from lyrictide.sources.folders import resolve_hadoop_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A temporary folder for a job's intermediate tables, deleted when the ``with`` block exits.

    Any data needed afterwards must be checkpointed or written elsewhere before the block exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_work_folder(spark)
        self._n_tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = resolve_hadoop_path(self.spark, self._folder)
        file_system.delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back.

        Shuffle file cleanup is enabled for the write, since those files are never read again. Peak
        shuffle disk usage is therefore that of the largest step rather than the sum of all steps.
        """
        self._n_tables += 1
        table_path = f"{self._folder}/{self._n_tables}"
        previous_setting = self.spark.conf.get(SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            # These tables are mostly hashes, which don't benefit from dictionary encoding.
            df.write.option("parquet.enable.dictionary", "false").parquet(table_path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
        return self.spark.read.schema(df.schema).parquet(table_path)
