"""Helpers for reading and writing Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Readings take only a few bytes each, so a default-sized row group would hold too many rows for one task to read quickly.
_ROW_GROUP_LIMITS = {
    "parquet.block.row.count.limit": 500_000,
    "parquet.block.size": 16 * 2**20,
}


def read_parquet(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read zero or more Parquet paths. The explicit schema avoids a schema inference job."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        to_arrow_schema(struct_type).empty_table(), struct_type
    )


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """A writer that refuses a path which already exists."""
    return df.write.format("parquet").options(**_ROW_GROUP_LIMITS)
