"""Create small DataFrames from data already on the driver, such as seed values, log entries and reports."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from mappings of column name to value. Missing columns are null.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and starts no Python worker.
    """
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
