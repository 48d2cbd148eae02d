"""Repair the lines of malformed price records when their own values confirm the result.

A price line has three measures derived from its prices: change, return and spread. They serve as a checksum. Every
assignment of a line's tokens to the nine measures is tried, and the line is repaired only if exactly one of them is
consistent. A line is assumed to have either extra commas or missing ones, but not both. All of this is done per row,
so there is no shuffle. The exhaustive search is slow, so it runs only on lines whose commas are ambiguous.
"""

from pyspark.sql import DataFrame

from closebell.functions import cells
from closebell.schemas import MEASURE_COLUMN_MAP, STAGED_PRICES
from closebell.sources.csv_files import count_fields

# Repair outcomes: extracted intact from another line's unclosed quote, stripped of quotes or trailing commas, rejoined
# at thousands separators, or padded with the empty fields it omitted.
EXTRACTED = "freed"
CLEANED = "tidied"
REJOINED = "rejoined"
PADDED = "padded"
# Failure outcomes: several parses are consistent, or none is.
AMBIGUOUS = "ambiguous"
UNCONFIRMED = "unconfirmed"

# Derived measures are written with four decimal places, so allow for this much rounding error.
TOLERANCE = 1e-4

_PRICE_COLUMNS = list(STAGED_PRICES.columns)
_NUM_LEADING_COLUMNS = len(_PRICE_COLUMNS) - len(MEASURE_COLUMN_MAP)
# Maximum tokens that thousands separators can split a number into if it fits its column. This bounds the search space.
_MAX_TOKENS_PER_FIELD = {column: 3 for column in MEASURE_COLUMN_MAP} | {
    "volume": 7,
    "daily_return_pct": 2,
}
_GROUPED_NUMBER_PATTERN = r"\A[+-]?[1-9][0-9]{0,2}(?:,[0-9]{3})+(?:\.[0-9]*)?\z"
# A comma can only be a thousands separator if it is followed by three digits and preceded by a token of at most three.
_THOUSANDS_SEPARATOR_PATTERN = r",(?=[0-9]{3}(?![^.,]))(?<=(?:\A|,)[+-]?[0-9]{1,3},)"
# Numbers are never written with leading zeros, but a token split off at a thousands separator can have them.
_ZERO_PADDED_PATTERN = r"\A0[0-9]"


def repair_lines(records_df: DataFrame) -> DataFrame:
    """Try to repair each line in the ``raw_text`` of malformed price records, skipping empty and quote-only lines.

    Returns one row per line with the record's ``file`` and ``record_id``, the 1-based ``line_number`` within the record,
    the ``line_text``, the ``repair`` outcome and the eleven price columns, which are null if the outcome is ``ambiguous``
    or ``unconfirmed``. Empty fields are null and never imputed. Leading record number or date fields, which
    ``cell_count`` excludes, are skipped in every line. A record with no text yields one unconfirmed row.
    """
    split_lines_sql = (
        r"""filter(split(raw_text, r'[\r\n]+'), line -> btrim(line, '"') != '')"""
    )
    is_single_line_sql = r"""not (contains(raw_text, '\n') or contains(raw_text, '\r') or left(raw_text, 1) in ('', '"'))"""
    lines_df = records_df.selectExpr(
        "file",
        "record_id",
        f"greatest({count_fields('raw_text')} - cell_count, 0) as stamps",
        f"if({is_single_line_sql}, array(raw_text), {split_lines_sql}) as texts",
    ).selectExpr("* except (texts)", "posexplode_outer(texts) as (place, line_text)")
    lineage_cols = ("file", "record_id", "line_number", "line_text")
    is_well_formed_sql = f"not contains(line_text, '\"') and {count_fields('line_text')} = stamps + {len(_PRICE_COLUMNS)}"
    cleaned_sql = f"if({is_well_formed_sql}, line_text, trim(trailing ',' from replace(line_text, '\"')))"
    tokenized_df = cells.select_without_inlining(
        lines_df.selectExpr("*", "place + 1 as line_number"),
        *lineage_cols,
        f"place > 0 and {is_well_formed_sql} as is_freed",
        f"slice(split({cleaned_sql}, ','), stamps + 1, octet_length(line_text) + 1) as pieces",
    )
    parsed_df = cells.select_without_inlining(
        _with_candidate_parses(tokenized_df),
        *lineage_cols,
        "is_freed",
        "size(pieces) as found",
        "readings",
    )
    outcome_sql = f"""
        case when is_freed then '{EXTRACTED}'
             when array_size(readings) > 1 then '{AMBIGUOUS}'
             when not array_size(readings) <=> 1 then '{UNCONFIRMED}'
             when found > {len(_PRICE_COLUMNS)} then '{REJOINED}'
             when found < {len(_PRICE_COLUMNS)} then '{PADDED}'
             else '{CLEANED}' end"""
    selected_parse_sql = "if(array_size(readings) = 1, readings[0], null)"
    return parsed_df.selectExpr(
        *lineage_cols, f"{outcome_sql} as repair", f"{selected_parse_sql} as reading"
    ).selectExpr(
        *lineage_cols,
        "repair",
        *(
            f"nullif(reading[{index}], '') as {column}"
            for index, column in enumerate(_PRICE_COLUMNS)
        ),
    )


def _with_candidate_parses(lines_df: DataFrame) -> DataFrame:
    """Add ``readings``, the distinct consistent parses of the tokens in ``pieces``. Extracted lines are taken as is.

    If merging at every possible thousands separator leaves nine measures, that is the only possible parse; if it leaves
    more, there is none. The exhaustive search runs only on lines left with fewer.
    """
    # Lines contain no newlines, so a newline can be a placeholder for thousands separators while splitting on commas.
    measures_sql = (
        f"array_join(slice(pieces, {_NUM_LEADING_COLUMNS + 1}, size(pieces)), ',')"
    )
    merged_tokens_sql = rf"split(regexp_replace({measures_sql}, r'{_THOUSANDS_SEPARATOR_PATTERN}', '\n'), ',')"
    valid_grouping_sql = " and ".join(
        rf"""(not contains(get(joined, {index}), '\n') or replace(get(joined, {index}), '\n', ',') rlike r'{_GROUPED_NUMBER_PATTERN}'
            and size(split(get(joined, {index}), '\n')) <= {max_tokens})"""
        for index, max_tokens in enumerate(_MAX_TOKENS_PER_FIELD.values())
    )
    leading_exprs = (f"get(pieces, {index})" for index in range(_NUM_LEADING_COLUMNS))
    measure_exprs = (
        rf"replace(get(joined, {index}), '\n')"
        for index in range(len(MEASURE_COLUMN_MAP))
    )
    single_parse_sql = f"if(size(joined) = {len(MEASURE_COLUMN_MAP)} and {valid_grouping_sql}, array({', '.join([*leading_exprs, *measure_exprs])}), null)"
    search_sql = f"array_distinct(filter({_readings('pieces')}, reading -> {_is_consistent_sql('reading')}))"
    parses_sql = f"""
        case when is_freed then array(pieces)
             when array_size(joined) < {len(MEASURE_COLUMN_MAP)} then {search_sql}
             when {_is_consistent_sql("only_reading")} then array(only_reading) end"""
    return (
        lines_df.selectExpr("*", f"{merged_tokens_sql} as joined")
        .selectExpr("*", f"{single_parse_sql} as only_reading")
        .selectExpr(*lines_df.columns, f"{parses_sql} as readings")
    )


def _readings(tokens_col: str) -> str:
    """Build SQL that enumerates all eleven-field parses, merging tokens if there are too many and padding otherwise.

    Parses are extended one measure at a time and pruned once they have merged or padded more than the line requires.
    """
    surplus_sql = f"(size({tokens_col}) - {len(_PRICE_COLUMNS)})"
    next_tokens_sql = f"slice({tokens_col}, so_far.used + 1, width)"
    valid_widths_sql = f"""filter(if({surplus_sql} < 0, array(0, 1), sequence(1, most)), width ->
        abs(so_far.used + width - size(so_far.cells) - 1) <= abs({surplus_sql})
        and (width < 2 or array_join({next_tokens_sql}, ',') rlike r'{_GROUPED_NUMBER_PATTERN}'))"""
    extended_parse_sql = f"named_struct('cells', concat(so_far.cells, array(array_join({next_tokens_sql}, ''))), 'used', so_far.used + width)"
    return f"""aggregate(
        array({", ".join(map(str, _MAX_TOKENS_PER_FIELD.values()))}),
        array(named_struct('cells', slice({tokens_col}, 1, {_NUM_LEADING_COLUMNS}), 'used', {_NUM_LEADING_COLUMNS})),
        (begun, most) -> flatten(transform(begun, so_far -> transform({valid_widths_sql}, width -> {extended_parse_sql}))),
        ended -> filter(ended, whole -> whole.used = size({tokens_col})).cells)"""


def _is_consistent_sql(parse_col: str) -> str:
    """Build a SQL predicate that at least one derived measure is present and all present ones match the prices."""
    text_exprs = {
        column: f"{parse_col}[{index}]" for index, column in enumerate(_PRICE_COLUMNS)
    }
    numeric_exprs = {
        column: cells.parse_double(cells.extract_numeric_string(text_exprs[column]))
        for column in MEASURE_COLUMN_MAP
    }
    change_sql = f"{numeric_exprs['close']} - {numeric_exprs['open']}"
    expected_exprs = {
        "price_change": change_sql,
        "daily_return_pct": f"try_divide(100 * ({change_sql}), {numeric_exprs['open']})",
        "high_low_spread": f"{numeric_exprs['high']} - {numeric_exprs['low']}",
    }
    checks = (
        f"""({text_exprs[column]} = '' or not {text_exprs[column]} rlike r'{_ZERO_PADDED_PATTERN}'
            and abs({numeric_exprs[column]} - ({expected_sql})) <= {TOLERANCE})"""
        for column, expected_sql in expected_exprs.items()
    )
    return " and ".join(
        [
            f"concat({', '.join(text_exprs[column] for column in expected_exprs)}) != ''",
            *checks,
        ]
    )
