"""CSV records that don't match the schema are rejected before loading. All malformed files are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from closebell import Store
from closebell.cli import main
from closebell.plans import facts, summaries
from closebell.plans.screening import ScreeningReport, screen_files
from closebell.schemas import (
    COMPANY_LINES,
    FACTS,
    MALFORMED_RECORDS,
    PRICE_LINES,
    QUARANTINE,
    SECTORS,
    STAGED_COMPANIES,
    STAGED_PRICES,
    STOCKS,
)
from closebell.sources.csv_files import (
    read_companies_csv,
    read_prices_csv,
    read_validated_csv,
)
from closebell.streaming.bars import ingest_bars
from closebell.streaming.batches import read_staged_landing
from closebell.streaming.companies import track_company_versions
from tests.support import TODAY, collect_sorted_rows, rows, stock, write_tables

SOUND = "AAA,2026-05-04,10,12,9,11,11,1000,1,10,3"
THOUSANDS_SEPARATOR_LINE = "AAA,2026-05-01,10,12,9,11,11,1,234,567,1,10,3"
TRUNCATED_LINE = "AAA,2026-05-05,10,12,9,11,11,12"
MALFORMED_PRICE_RECORDS = [
    ("prices", 1, 13, "too_many_cells", THOUSANDS_SEPARATOR_LINE),
    ("prices", 3, 8, "too_few_cells", TRUNCATED_LINE),
]

QUOTED_RECORD = 'NEW,"New, Inc.",NYSE,,,Mills,,5e9,,,,"Two\nlines, ""quoted"" \\"'
UNQUOTED_COMMA_RECORD = 'BAD,Bad, Inc.,NYSE,,Shifted,Mills,,5e9,,,,"Two\nlines"'
MALFORMED_COMPANY_RECORDS = [
    ("companies", 2, 13, "too_many_cells", UNQUOTED_COMMA_RECORD)
]


def write_landing_csv(
    landing_dir: Path, columns, *records: str, newline: str = "\n"
) -> str:
    landing_dir.mkdir()
    (landing_dir / "file.csv").write_text(
        newline.join([",".join(columns), *records]), newline=""
    )
    return str(landing_dir)


def malformed(store: Store) -> list[tuple]:
    return collect_sorted_rows(
        store.read(MALFORMED_RECORDS).filter("endswith(file, '/file.csv')").drop("file")
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, write_tables(tmp_path / "store", dim_stock=[stock(1, "AAA")]))


@pytest.fixture
def prices(tmp_path) -> str:
    return write_landing_csv(
        tmp_path / "prices",
        STAGED_PRICES.columns,
        THOUSANDS_SEPARATOR_LINE,
        SOUND,
        TRUNCATED_LINE,
        newline="\r\n",
    )


@pytest.fixture
def companies(tmp_path) -> str:
    return write_landing_csv(
        tmp_path / "companies",
        STAGED_COMPANIES.columns,
        QUOTED_RECORD,
        UNQUOTED_COMMA_RECORD,
        "",
    )


PRICE_LOADERS = {
    "reload": lambda store, path: facts.reload_facts(
        store, read_prices_csv(store.spark, path), TODAY
    ),
    "merge": lambda store, path: facts.upsert_bars(
        store, read_prices_csv(store.spark, path, multi_line=False)
    ),
    "append": lambda store, path: summaries.append_bars(
        store, read_prices_csv(store.spark, path, typed=True)
    ),
    "stream": lambda store, path: ingest_bars(
        store, read_staged_landing(store.spark, path, PRICE_LINES)
    ),
}


@pytest.mark.parametrize("load", PRICE_LOADERS)
def test_every_price_loader_routes_ragged_lines_to_malformed_records(
    store, prices, load
):
    PRICE_LOADERS[load](store, prices)
    assert rows(store.read(FACTS), "date_key", "volume") == [(20260504, 1000)]
    assert (
        malformed(store) == MALFORMED_PRICE_RECORDS and store.read(QUARANTINE).isEmpty()
    )


def test_ragged_line_fails_all_or_nothing_load(spark, store, prices):
    report = facts.reload_facts(
        store, read_prices_csv(spark, prices), TODAY, all_or_nothing=True
    )
    assert (
        report.status,
        report.rows_read,
        report.rows_skipped,
        report.rows_malformed,
    ) == ("failed", 3, 0, 2)
    assert malformed(store) == MALFORMED_PRICE_RECORDS and store.read(FACTS).isEmpty()


def test_screening_counts_each_record_once_and_produces_loadable_output(
    spark, store, prices, companies
):
    reports = screen_files(
        store, read_prices_csv(spark, prices), read_companies_csv(spark, companies)
    )
    assert reports == [
        ScreeningReport("prices", "screened_prices", 3, 1, 2),
        ScreeningReport("companies", "screened_companies", 2, 1, 1),
    ]
    assert (
        facts.reload_facts(
            store, store.read("screened_prices"), TODAY, all_or_nothing=True
        ).rows_inserted
        == 1
    )
    assert main(["screen", store.root, "prices", prices]) == 1
    assert (
        malformed(Store(spark, store.root))
        == MALFORMED_COMPANY_RECORDS + MALFORMED_PRICE_RECORDS
    )


def test_type_mismatch_flags_record_as_malformed(spark, tmp_path):
    landing_dir = write_landing_csv(
        tmp_path / "typed", STAGED_PRICES.columns, SOUND.replace("1000", "many")
    )
    prices_df = read_prices_csv(spark, landing_dir, typed=True)
    assert rows(prices_df, "symbol", "malformed.reason", "malformed.cell_count") == [
        (None, "unreadable_cell", 11)
    ]


@pytest.mark.parametrize("load", ["reload", "append", "stream"])
def test_unclosed_quote_in_last_cell_does_not_silently_drop_following_lines(
    store, tmp_path, load
):
    unclosed_line = SOUND.removesuffix("3") + '"3'
    next_line = SOUND.replace("05-04", "05-05")
    PRICE_LOADERS[load](
        store,
        write_landing_csv(
            tmp_path / "open", STAGED_PRICES.columns, SOUND, unclosed_line, next_line
        ),
    )
    ((*error_details, raw_text),) = malformed(store)
    assert error_details == [
        "prices",
        2,
        11,
        "unreadable_cell",
    ] and raw_text.startswith(f"{unclosed_line}\n{next_line}")
    assert store.read(FACTS).count() == 1


@pytest.mark.parametrize("description", ["Plain", '"Quoted"'])
def test_unclosed_quote_in_description_does_not_silently_drop_next_company(
    spark, tmp_path, description
):
    multiline_record = (
        'ONE,One,NYSE,,,Mills,,5e9,,,,"Clients:\n' + ", ".join("ABCDEFGHIJKLM") + '"'
    )
    unclosed_record = 'TWO,Two,NYSE,,,Mills,,5e9,,,,"Open'
    next_record = f"SIX,Six,NYSE,,,Mills,,5e9,,,40,{description}"
    landing_dir = write_landing_csv(
        tmp_path / "open",
        STAGED_COMPANIES.columns,
        multiline_record,
        unclosed_record,
        next_record,
    )
    companies_df = read_companies_csv(spark, landing_dir).orderBy("row_id")
    assert rows(companies_df, "symbol", "malformed.reason") == [
        ("ONE", None),
        (None, "unreadable_cell"),
    ]


def test_quoted_price_cell_may_contain_commas_and_newlines(spark, tmp_path):
    landing_dir = write_landing_csv(
        tmp_path / "quoted",
        STAGED_PRICES.columns,
        SOUND.replace("1000", '"1,000\n2,000"'),
    )
    assert rows(read_prices_csv(spark, landing_dir), "volume", "malformed") == [
        ("1,000\n2,000", None)
    ]


def test_malformed_records_can_be_counted_without_selecting_data_columns(spark, prices):
    assert (
        read_validated_csv(spark.read, prices, STAGED_PRICES.as_text())
        .filter("malformed is not null")
        .count()
        == 2
    )


def test_cell_counts_and_raw_text_match_stdlib_csv_writer(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a", " ", "\t", '"', ",", "\n", "\r", "\r\n", "\\", "é", "🙂", "#"]
    records = [
        [
            "".join(rng.choices(fragments, k=rng.randrange(4)))
            for _ in range(rng.choice([2, 11, 12, 12, 13, 40]))
        ]
        for _ in range(3000)
    ]

    def to_csv_record(cells: list[str]) -> str:
        csv.writer(buffer := io.StringIO()).writerow(cells)
        return buffer.getvalue().removesuffix("\r\n")

    companies_df = read_companies_csv(
        spark,
        write_landing_csv(
            tmp_path / "any", STAGED_COMPANIES.columns, *map(to_csv_record, records), ""
        ),
    )
    assert rows(
        companies_df.orderBy("row_id"),
        "description",
        "malformed.cell_count",
        "malformed.raw_text",
    ) == [
        (
            (cells[-1] or None, None, None)
            if len(cells) == 12
            else (None, len(cells), to_csv_record(cells))
        )
        for cells in records
    ]
