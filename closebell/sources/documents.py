"""Build, write and read JSON documents for a dashboard page.

A document aggregates all rows of a report into a single value, so use these functions only for reports whose size
doesn't grow with the number of stocks, such as top-N lists and aggregates by sector or month.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCUMENT = "document"


def to_list_document(
    df: DataFrame, order_by: Sequence[Column | str], item_expr: str = "struct(*)"
) -> DataFrame:
    """Collect ``item_expr`` (by default the whole row as a struct) into an array document sorted by ``order_by``."""
    ranked_df = df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"),
        F.expr(item_expr).alias("item"),
    )
    return ranked_df.selectExpr(
        f"array_sort(collect_list(struct(rank, item))).item as {DOCUMENT}"
    )


def to_series_document(
    df: DataFrame, order_by: Sequence[Column | str], label: str, value: str | None
) -> DataFrame:
    """Build a chart document with parallel ``labels`` and ``data`` arrays. ``data`` is empty if ``value`` is None."""
    points_df = to_list_document(
        df, order_by, f"struct({label} as label, double({value or 'null'}) as value)"
    )
    data_expr = f"{DOCUMENT}.value" if value else "cast(array() as array<double>)"
    return points_df.selectExpr(
        f"struct({DOCUMENT}.label as labels, {data_expr} as data) as {DOCUMENT}"
    )


def to_record_document(df: DataFrame) -> DataFrame:
    """Convert a single-row report to a struct document."""
    return df.selectExpr(f"struct(*) as {DOCUMENT}")


def combine_documents(documents: Mapping[str, DataFrame]) -> DataFrame:
    """Combine documents into one, nesting each under its key in ``documents``."""
    renamed_dfs = (df.toDF(name) for name, df in documents.items())
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        renamed_dfs,
    )
    struct_fields = ", ".join(
        f"any_value({name}, true) as {name}" for name in documents
    )
    return union_df.selectExpr(f"struct({struct_fields}) as {DOCUMENT}")


def write_document(df: DataFrame, base_dir: str, name: str) -> None:
    """Write a document as one line of JSON, including null fields, to the new partition ``<base_dir>/name=<name>``."""
    df.select(F.to_json(DOCUMENT, {"ignoreNullFields": "false"})).write.text(
        f"{base_dir}/name={name}"
    )


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the ``name`` and JSON text of each document in ``base_dir``."""
    return (
        spark.read.schema("value string, name string")
        .text(base_dir)
        .selectExpr("name", f"value as {DOCUMENT}")
    )
