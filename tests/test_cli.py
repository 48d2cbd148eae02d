"""End-to-end CLI tests using synthetic companies and prices."""

from closebell import Store, Warehouse
from closebell.cli import main
from closebell.operators.staging import QUOTE_FIELDS
from closebell.schemas import STAGED_COMPANIES, STAGED_PRICES
from tests.support import TODAY, rows, stock, write_tables


def test_end_to_end_from_feeds_to_reports(spark, data_root, tmp_path, capsys):
    store_path = str(tmp_path / "store")
    feeds_dir = data_root / "sf0.001"

    def run_cli(command: str, *args) -> int:
        return main([command, store_path, "--as-of", "2026-05-05", *map(str, args)])

    def write_csv(filename: str, columns, line: str):
        (tmp_path / filename).write_text(f"{','.join(columns)}\n{line}\n")
        return tmp_path / filename

    assert (
        run_cli(
            "rebuild",
            "--quotes",
            feeds_dir / "quote_feed.parquet",
            "--profiles",
            feeds_dir / "profile_feed.parquet",
        )
        == 0
    )
    initial_count = Warehouse.open(spark, store_path).facts.count()

    assert (
        run_cli(
            "load-companies",
            write_csv(
                "new.csv",
                STAGED_COMPANIES.columns,
                'NEW,"New, Inc.",NYSE,,,Mills,,5e9,,,,',
            ),
        )
        == 0
    )
    invalid_csv = write_csv(
        "faulty.csv", STAGED_PRICES.columns, "NEW,2026-05-04,,12,9,11,11,100,1,10,3"
    )
    assert run_cli("load-prices", invalid_csv, "--mode", "all-or-nothing") == 1
    corrected_csv = write_csv(
        "mended.csv", STAGED_PRICES.columns, "NEW,2026-05-04,10,12,9,11,11,100,1,10,3"
    )
    assert run_cli("load-prices", corrected_csv, "--mode", "merge") == 0
    assert Warehouse.open(spark, store_path).facts.count() == initial_count + 1

    assert run_cli("maintain", "--clean", "--retain-years", 1, "--skip-summaries") == 0
    assert rows(
        Warehouse.open(spark, store_path).facts.selectExpr("min(date_key) > 20250505")
    ) == [(True,)]

    capsys.readouterr()
    assert run_cli("verify") == 1
    assert run_cli("query", "sector_performance") == 0
    assert (
        run_cli("sql", "select company_name from dim_stock where symbol = 'NEW'") == 0
    )
    assert run_cli("superseded") == 0
    output = capsys.readouterr().out
    assert all(
        text in output
        for text in (
            "facts_reach_row_target",
            "Mills",
            "New, Inc.",
            "/store/dim_stock/",
        )
    )


def test_wide_format_load_and_symbol_onboarding(spark, tmp_path, capsys):
    quote = dict.fromkeys(QUOTE_FIELDS, 10.0)
    download = {
        "download_id": 1,
        "quote_date": TODAY,
        "aaa": quote,
        "hot": quote | {"close": 12.5},
    }
    store_path = write_tables(
        tmp_path / "store", dim_stock=[stock(1, "AAA")], wide_quote_feed=[download]
    )
    assert (
        main(
            [
                "daily",
                store_path,
                "--wide",
                "--quotes",
                f"{store_path}/wide_quote_feed.parquet",
            ]
        )
        == 0
    )
    assert rows(
        Warehouse.open(spark, store_path).facts, "stock_key", "close_price"
    ) == [(1, "10.0000")]

    (tmp_path / "new.csv").write_text(
        f"{','.join(STAGED_COMPANIES.columns)}\nHOT,Hot Inc.,,,,,,,,,,\n"
    )
    staged_prices_path = Store(spark, store_path).location(STAGED_PRICES.name)
    assert (
        main(
            [
                "onboard",
                store_path,
                "--prices",
                staged_prices_path,
                "--companies",
                str(tmp_path / "new.csv"),
            ]
        )
        == 0
    )
    assert main(["history", store_path, "HOT", "--as-of", str(TODAY)]) == 0
    assert "12.5000" in capsys.readouterr().out
