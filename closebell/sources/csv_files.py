"""Read and write staged CSV files, with lossless round-tripping of text and validation on read."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from closebell import schemas
from closebell.operators.ordering import with_sequential_id
from closebell.schemas import TableSchema

# Multiline CSV files are not splittable across tasks, so cap the file size.
MAX_LINES_PER_FILE = 2_000_000

# Quotes are escaped by doubling. charToEscapeQuoteEscaping defaults to NUL, which would drop NULs from quoted text.
_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": MAX_LINES_PER_FILE,
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    # Fail if the header doesn't match the schema, instead of mapping columns by position.
    "enforceSchema": False,
    # An empty field is null and a quoted empty field is an empty string. Spark distinguishes them only if null has
    # its own sentinel; this one uses Unicode noncharacters, which don't occur in real text.
    "nullValue": f"{chr(0xFDD0)}null{chr(0xFDD0)}",
}

# The column that flags malformed records, and its reason codes.
MALFORMED = "malformed"
TOO_MANY_CELLS = "too_many_cells"
TOO_FEW_CELLS = "too_few_cells"
UNREADABLE_CELL = "unreadable_cell"

_RAW_TEXT = "_raw_text"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _RAW_TEXT,
    # With column pruning enabled, the parser doesn't detect records with the wrong number of fields.
    "columnPruning": False,
    # A record with more fields than this fails the read. It most likely means the file has lost its line breaks.
    "maxColumns": 1 << 20,
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,]*+'
# Patterns that detect a whole record embedded in another record's field, by file type: a date followed by nine
# measures, or a ticker followed by eleven fields, of which market cap and employees are numeric or empty.
_ANY, _DIGITS = r",[^,\r\n]*+", r",[0-9.eE+]*+"
_EMBEDDED_RECORD_PATTERNS = {
    tuple(schemas.STAGED_PRICES.columns): r"[\r\n][^\r\n]*?,[0-9]{4}-[0-9]{2}-[0-9]{2}"
    + 9 * _ANY,
    tuple(schemas.STAGED_COMPANIES.columns): (
        r"[\r\n](?:[0-9-]++,){0,2}[A-Z0-9.^=-]++"
        + 6 * _ANY
        + _DIGITS
        + 2 * _ANY
        + _DIGITS
        + ","
    ),
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as CSV to a new directory. Sorting the output files by name gives the partition order."""
    df.write.options(**_WRITE_OPTIONS).csv(output_dir)


def read_csv(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read files written by :func:`write_csv`. Use :func:`read_validated_csv` for files from any other source."""
    return spark.read.schema(schema.ddl).options(**READ_OPTIONS).csv(path)


def read_validated_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: TableSchema,
    multi_line: bool = True,
) -> DataFrame:
    """Read price or company CSV files with a header, in batch or streaming mode, and add a ``malformed`` column.

    The column is null for valid records. If a record has too many or too few fields, or a field that doesn't parse as
    its declared type, it holds ``reason``, ``cell_count``, ``raw_text`` and ``file``, and all data fields are set to
    null because they may have shifted. Columns before ``symbol`` are metadata (IDs or dates); they are preserved and
    excluded from the field count.

    Without ``multi_line``, fields can't contain line breaks, but large files are splittable. With it, an unclosed
    quote consumes the following lines, so a field that contains a whole embedded record is also flagged as unreadable.
    """
    columns = list(schema.columns)
    metadata_cols = columns[: columns.index("symbol")]
    data_cols = columns[columns.index("symbol") :]
    count = f"{count_fields(_RAW_TEXT)} - {len(metadata_cols)}"
    reason = f"""case sign({count} - {len(data_cols)})
        when 1 then '{TOO_MANY_CELLS}' when -1 then '{TOO_FEW_CELLS}' else '{UNREADABLE_CELL}' end"""
    error = f"struct({reason} as reason, {count} as cell_count, {_RAW_TEXT} as raw_text, _metadata.file_path as file)"
    options = {**READ_OPTIONS, **_PERMISSIVE_OPTIONS, "multiLine": multi_line}
    df = (
        reader.schema(f"{schema.ddl}, {_RAW_TEXT} string")
        .options(**options)
        .format("csv")
        .load(path)
    )
    if multi_line and (
        record_pattern := _EMBEDDED_RECORD_PATTERNS.get(tuple(data_cols))
    ):
        df = df.withColumn(
            _RAW_TEXT,
            F.coalesce(
                _RAW_TEXT, _serialize_if_embedded_record(record_pattern, schema)
            ),
        )
    # Spark rejects queries that reference only the corrupt record column, as counting malformed records would, so
    # reference a data column too.
    is_valid = f"concat({_RAW_TEXT}, left(coalesce(symbol, ''), 0)) is null"
    return df.selectExpr(
        *metadata_cols,
        *(f"if({_RAW_TEXT} is null, `{col}`, null) as `{col}`" for col in data_cols),
        f"if({is_valid}, null, {error}) as {MALFORMED}",
    )


def read_prices_csv(
    spark: SparkSession, path: str, typed: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read eleven-column price files with :func:`read_validated_csv` and add a sequential ``line_id``.

    Fields are read as strings by default so that invalid records can be quarantined with their raw values. Files
    written by the staging job contain only valid dates and numbers and are faster to read with ``typed``.
    """
    schema = schemas.STAGED_PRICES if typed else schemas.STAGED_PRICES.as_text()
    return add_line_numbers(
        read_validated_csv(spark.read, path, schema, multi_line), "line_id"
    )


def read_companies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read twelve-column company files as strings with :func:`read_validated_csv` and add a sequential ``row_id``."""
    return add_line_numbers(
        read_validated_csv(spark.read, path, schemas.STAGED_COMPANIES.as_text()),
        "row_id",
    )


def count_fields(text_col: str) -> str:
    """Return a SQL expression that counts a raw record's fields, ignoring commas inside quotes, even unclosed ones."""
    unquoted_commas = f"length(regexp_replace({text_col}, r'{_FIELD_PATTERN}', ''))"
    all_commas = f"octet_length({text_col}) - octet_length(replace({text_col}, ','))"
    return f"(if(contains({text_col}, '\"'), {unquoted_commas}, {all_commas}) + 1)"


def add_line_numbers(df: DataFrame, id_col: str) -> DataFrame:
    """Number the rows of a file scan from 1, ordered by file name and position. The files are parsed only once."""
    with_offsets_df = df.selectExpr(
        "*", "_metadata.file_path as _file", "_metadata.file_block_start as _offset"
    )
    return with_sequential_id(with_offsets_df, ["_file", "_offset"], id_col)


def _serialize_if_embedded_record(record_pattern: str, schema: TableSchema) -> Column:
    """Serialize a record back to CSV if one of its fields contains an embedded record; otherwise return null.

    The parser treats such records as valid, so it doesn't keep their raw text.
    """
    string_cols = (
        F.col(name) for name, dtype in schema.columns.items() if dtype == "string"
    )
    has_embedded_record = reduce(
        or_, (col.contains(",") & col.rlike(record_pattern) for col in string_cols)
    )
    return F.when(
        has_embedded_record,
        F.to_csv(F.struct(*schema.columns), {**_WRITE_OPTIONS, "header": False}),
    )
