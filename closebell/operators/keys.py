"""Surrogate key generation for new rows, and content digests that identify a delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

NUM_KEY_BUCKETS = 4096


def get_max_key(table_df: DataFrame, key_col: str) -> Column:
    """Return a scalar subquery for the table's maximum key, or 0 if the table is empty."""
    return table_df.selectExpr(f"coalesce(max({key_col}), 0)").scalar()


def assign_surrogate_keys(
    rows: DataFrame,
    key_col: str,
    key_offset: Column,
    natural_key: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Assign unique keys greater than ``key_offset``. Within a natural key, they increase with ``order``.

    Rows are hashed into buckets that are numbered in parallel, each bucket owning every 4,096th key. Keys therefore
    have gaps, but are deterministic: a task retry or a rerun on another cluster assigns the same keys to the same rows.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(NUM_KEY_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key, *order))
        .cast("bigint")
    )
    return rows.withColumn(
        key_col, (row_number - 1) * NUM_KEY_BUCKETS + bucket + 1
    ).withColumn(key_col, F.col(key_col) + key_offset)


def compute_content_digest(rows: DataFrame) -> str:
    """Return a short hash of the rows' content that is independent of row order and file layout."""
    return rows.agg(digest(rows.schema, rows.columns)).first()[0]


def digest(schema: StructType, columns: Sequence[str]) -> Column:
    """Build the aggregate expression used by :func:`compute_content_digest` over the given columns of ``schema``."""
    hash_inputs = (
        hash_input
        for name in columns
        for hash_input in _null_safe_hash_inputs(
            F.col(f"`{name}`"), schema[name].dataType
        )
    )
    return F.lower(
        F.hex(
            F.xxhash64(
                F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)"))
            )
        )
    )


def _null_safe_hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Add a null indicator at every nesting level. Spark's hashes skip nulls, so (null, 5) and (5, null) would collide."""
    match data_type:
        case StructType():
            value_inputs = [
                hash_input
                for field in data_type
                for hash_input in _null_safe_hash_inputs(
                    value[field.name], field.dataType
                )
            ]
        case ArrayType():
            value_inputs = [
                F.transform(
                    value,
                    lambda element: F.xxhash64(
                        *_null_safe_hash_inputs(element, data_type.elementType)
                    ),
                )
            ]
        case _:
            value_inputs = [value]
    return [value.isNull(), *value_inputs]
