"""Tests for staging. All tickers, API responses and malformed inputs are synthetic."""

import csv
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from closebell.operators import staging
from closebell.schemas import (
    COMPANY_LINES,
    PROFILE_FEED,
    QUOTE_FEED,
    STAGED_COMPANIES,
    STAGED_PRICES,
    TableSchema,
)
from closebell.sources import csv_files
from closebell.sources.literals import create_literal_df
from tests.support import TODAY, collect_sorted_rows, make_company_row, rows, settings

OHLC_SCHEMA = "open double, high double, low double, close double"


def collect_derived_measures(spark, *bars: tuple) -> list[tuple]:
    df = create_literal_df(
        spark,
        OHLC_SCHEMA,
        [dict(zip(("open", "high", "low", "close"), bar)) for bar in bars],
    )
    return rows(
        staging.derive_measures(df),
        "price_change",
        "daily_return_pct",
        "high_low_spread",
    )


def test_measures_use_decimal_rounding(spark):
    assert collect_derived_measures(
        spark, (10.0, 10.00005, 10.0, 10.00005), (16.0, 9.0, 9.00005, 15.999992)
    ) == [
        (0.0001, 0.0005, 0.0001),
        (0.0, -0.0001, -0.0001),
    ]


def test_measures_are_null_for_invalid_prices(spark):
    infinity = float("inf")
    assert collect_derived_measures(
        spark,
        (0.0, 2.0, None, 1.0),
        (infinity, infinity, 1.0, 1.0),
        (None, 3.0, 1.0, -infinity),
    ) == [
        (1.0, None, None),
        (None, None, None),
        (None, None, 2.0),
    ]


def compute_exact_measures(bar: tuple) -> tuple:
    open_price, high, low, close = (Decimal(repr(value)) for value in bar)
    with localcontext(prec=700):
        measures = (
            close - open_price,
            (close - open_price) / open_price * 100,
            high - low,
        )
        return tuple(
            float(value.quantize(Decimal("0.0001"), ROUND_HALF_UP))
            for value in measures
        )


def test_measures_are_exact_for_extreme_prices(spark):
    edge_cases = [
        (2e-8, 0.00005, 1e-30, 2.000001e-8),
        (3e-9, 2.0**61, 2.0**60, 10.07),
        (1e-9, 0.0, 0.0, 0.0),
    ]
    assert collect_derived_measures(spark, *edge_cases) == [
        (0.0, 0.0001, 0.0),
        (10.07, 335666666566.6667, 2.0**60),
        (0.0, -100.0, 0.0),
    ]
    rng = random.Random(6)

    def generate_price(exponent: int) -> float:
        mantissa = rng.choice(
            [
                2,
                2.000001,
                1.999999,
                5,
                -5,
                round(rng.uniform(-9, 9), rng.randint(3, 16)),
            ]
        )
        return float(f"{mantissa}e{exponent + rng.choice([0, 0, 0, 1, -7, 12, 30])}")

    bars = [
        tuple(generate_price(exponent) for _ in range(4))
        for exponent in rng.choices(range(-40, 40), k=3000)
    ]
    assert collect_derived_measures(spark, *bars) == [
        compute_exact_measures(bar) for bar in bars
    ]


def test_measures_match_decimal_arithmetic(spark):
    rng = random.Random(5)

    def generate_price() -> float:
        return round(
            rng.uniform(0.1, 1) * 10 ** rng.randint(-3, 5), rng.choice([4, 5, 5, 6, 20])
        )

    bars = [
        (
            rng.choice([generate_price(), 16.0, 20.0, 0.8]),
            generate_price(),
            generate_price(),
            generate_price(),
        )
        for _ in range(20_000)
    ]
    assert collect_derived_measures(spark, *bars) == [
        compute_exact_measures(bar) for bar in bars
    ]


def test_unpivots_wide_quotes_to_one_row_per_traded_ticker(spark):
    quote_template = "named_struct('Open', {0}, 'High', 3D, 'Low', 1D, 'Close', {1}, 'Adj Close', 2D, 'Volume', 9D)"
    wide_df = spark.sql(
        f"""select date'2024-01-02' as Date, {quote_template.format("double('nan')", "2D")} as `BRK.B`,
            {quote_template.format("1D", "double('nan')")} as IDLE, {quote_template.format("1D", "2D")} as UNWANTED"""
    )
    close_only_df = spark.sql(
        "select timestamp'2024-01-03' as Date, named_struct('Close', 5D) as AAA"
    )
    unrelated_df = spark.sql(
        "select date'2024-01-03' as Date, named_struct('Close', 5D) as ZZZ"
    )
    quotes_df = staging.unpivot_quotes(
        [wide_df, close_only_df, unrelated_df], ["BRK.B", "IDLE", "AAA", "ABSENT"]
    )
    assert collect_sorted_rows(staging.normalize_quotes(quotes_df)) == [
        ("AAA", date(2024, 1, 3), None, None, None, 5.0, None, None),
        ("BRK.B", date(2024, 1, 2), None, 3.0, 1.0, 2.0, 2.0, 9.0),
    ]


def test_parse_profiles_rejects_malformed_json_and_nulls_only_mistyped_fields(spark):
    expected_by_payload = {
        ' {"longName":"X","marketCap":{"a":1,"a":2},"fullTimeEmployees":7} ': (
            "X",
            None,
            7.0,
        ),
        '{"marketCap":"5","fullTimeEmployees":[1,{}],"longName":"X"}': (
            "X",
            None,
            None,
        ),
        '{"fullTimeEmployees":"NaN","marketCap":2.5e3,"bad":1}': ("", 2500.0, None),
    }
    malformed_payloads = [
        '{"longName":"X"}],"whole":true}',
        '{"longName":"X"}}',
        '{},"reply":{}',
        '{"longName":"X"},{}',
        '{"marketCap":NaN}',
        '{"other":"\\x"}',
    ]
    feed_df = create_literal_df(
        spark,
        PROFILE_FEED.ddl,
        [
            {"payload": payload}
            for payload in (*expected_by_payload, *malformed_payloads)
        ],
    )
    profiles = rows(
        staging.parse_profiles(feed_df),
        "company_name",
        "market_cap",
        "employees",
        "failure",
    )
    assert profiles[: len(expected_by_payload)] == [
        (*fields, None) for fields in expected_by_payload.values()
    ]
    assert [profile[-1] for profile in profiles[len(expected_by_payload) :]] == [
        "not_a_json_object"
    ] * len(malformed_payloads)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\\N",
        "null",
        "é",
        "😀",
        chr(0xFEFF),
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)),
    ]
    schema = TableSchema("texts", {"first": "string", "last": "string"})
    source_df = create_literal_df(
        spark,
        schema.ddl,
        [{"first": a, "last": b} for a, b in zip(texts, [None, *texts[:-1]])],
    )
    csv_files.write_csv(source_df, str(tmp_path / "texts"))
    assert collect_sorted_rows(
        csv_files.read_csv(spark, str(tmp_path / "texts"), schema)
    ) == collect_sorted_rows(source_df)


@pytest.mark.parametrize("multi_line", [True, False])
def test_line_ids_follow_file_and_row_order(spark, tmp_path, multi_line):
    volumes = iter(range(1, 1000))
    for file_name, row_count in (
        ("a.csv", 3),
        ("b.csv", 400),
        ("c.csv", 0),
        ("d.csv", 50),
    ):
        lines = [
            f"AAA,2024-01-02,1,1,1,1,1,{next(volumes)},0,0,0" for _ in range(row_count)
        ]
        (tmp_path / file_name).write_text(
            "\r\n".join([",".join(STAGED_PRICES.columns), *lines]), newline=""
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 10,
        },
    ):
        actual = rows(
            csv_files.read_prices_csv(spark, str(tmp_path), multi_line=multi_line),
            "line_id",
            "volume",
        )
    assert sorted(actual) == [(line_id, str(line_id)) for line_id in range(1, 454)]


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    swapped_header = ",".join(STAGED_PRICES.columns).replace("high,low", "low,high")
    (tmp_path / "prices.csv").write_text(
        f"{swapped_header}\nAAA,2024-01-02,1,1,2,1,1,1,0,0,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_prices_csv(spark, str(tmp_path)).collect()


def test_clean_companies_fills_defaults_and_assigns_market_cap_tiers(spark):
    expected_tiers = {
        "2e11": "Mega-cap",
        "199999999999.9": "Large-cap",
        "3e8": "Small-cap",
        "-5": "Micro-cap",
        "0.9": "Unknown",
    }
    company_rows = [
        make_company_row(row_id, " AAA\t", TODAY, company_name=" ", market_cap=cap)
        for row_id, cap in enumerate(expected_tiers)
    ]
    cleaned_df = staging.clean_companies(
        create_literal_df(
            spark, COMPANY_LINES.ddl, [*company_rows, make_company_row(9, " ", TODAY)]
        )
    )
    assert rows(
        cleaned_df, "company_name", "country", "currency", "market_cap_tier"
    ) == [("AAA", "USA", "USD", tier) for tier in expected_tiers.values()]


def test_tier_stated_caps_assigns_tiers_from_raw_market_cap(spark):
    expected_tiers = {
        "0.5": "Micro-cap",
        "1e-999": "Micro-cap",
        "-0.0e5": "Unknown",
        "1e30": "Mega-cap",
        "1,5": "Unknown",
    }
    company_rows = [
        make_company_row(row_id, "AAA", TODAY, market_cap=cap)
        for row_id, cap in enumerate(expected_tiers)
    ]
    cleaned_df = staging.clean_companies(
        create_literal_df(spark, COMPANY_LINES.ddl, company_rows), tier_stated_caps=True
    )
    assert rows(cleaned_df, "market_cap", "market_cap_tier") == [
        (None, tier) for tier in expected_tiers.values()
    ]
