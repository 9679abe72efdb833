"""Read-only access to the network's tables by name."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from stationflow.schema import SCHEMAS, Network
from stationflow.sources.filesystem import SharedPath
from stationflow.sources.parquet import parquet_writer, read_parquet
from stationflow.sources.report_sizes import repartition_reports
from stationflow.sources.scratch import new_scratch_path
from stationflow.sources.table_folder import TableFolder


def _count_files(df: DataFrame) -> int:
    return df.selectExpr("input_file_name()").distinct().count()


class Tables:
    """Reader for warehouse tables and standalone ``<name>.parquet`` files or folders. Warehouse tables take precedence.

    Schemas are declared up front, so opening a table does not trigger a Spark job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._managed = TableFolder(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        return read_parquet(self._spark, SCHEMAS[name], self._paths(name))

    def _paths(self, name: str) -> list[str]:
        unmanaged_path = f"{self._managed.root}/{name}.parquet"
        is_unmanaged = (
            name not in self._managed
            and SharedPath(self._spark, unmanaged_path).exists()
        )
        return [unmanaged_path] if is_unmanaged else self._managed.paths(name)

    @property
    def network(self) -> Network:
        return Network(*(self[name] for name in Network._fields))

    @property
    def reports(self) -> DataFrame:
        """The raw reports, repartitioned so that parsing uses all cores."""
        return repartition_reports(self["report_files"], "file_name")

    def replay(
        self, name: str, columns: Sequence[str] = ("*",), batches: int = 3
    ) -> DataFrame:
        """Replay a table as a stream of about ``batches`` micro-batches, to backfill a streaming job from history.

        The file source advances by whole files, so a single-folder table with enough files is read in place. Any other
        table is first split into files in scratch storage.
        """
        df = self[name].select(*columns)
        folders = self._paths(name)
        n_files = _count_files(df)
        if len(folders) > 1 or n_files < batches:
            folders = [new_scratch_path(self._spark, name)]
            target_file_count = batches * self._spark.sparkContext.defaultParallelism
            parquet_writer(df).option(
                "maxRecordsPerFile", ceil(df.count() / target_file_count)
            ).save(folders[0])
            n_files = _count_files(read_parquet(self._spark, df.schema, folders)) or 1
        reader = self._spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", ceil(n_files / batches)
        )
        return reader.parquet(folders[0])
