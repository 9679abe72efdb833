"""Column and UDF helpers shared by the document operators."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ROW_KEY = ["rank", "text_hash"]

_MAX_RANK = 2**63 - 1


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def readable(text: Column | str = "text") -> Column:
    """Sanitise text to non-null, valid UTF-8 so that Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def row_key() -> list[Column]:
    """Return two non-null key columns that order documents by id and distinguish different texts with the same id."""
    return [
        F.coalesce(doc_id(), F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64("text").alias("text_hash"),
    ]


def wrap_documents(docs: DataFrame, *derived_cols: Column) -> DataFrame:
    """Nest each row in a ``document`` struct alongside the derived columns, to avoid column name collisions."""
    return docs.select(F.struct("*").alias("document"), *derived_cols)


def is_held_out(n_folds: int, fold: int = 2) -> Column:
    """Check whether the CRC-32 of the id, cast to string, falls in the holdout fold. Null ids are never held out."""
    return (
        (F.crc32(doc_id().cast("string").cast("binary")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_udf(func: Callable[..., Any], result_type: str) -> Callable[..., Column]:
    """Wrap a per-document function as a UDF. Documents are transferred in Arrow batches and decoded one at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(process_batch, spark_type)
