"""Malformed price lines are repaired only when their values confirm a single parse. All test data is synthetic."""

import random
import re
from itertools import combinations, pairwise, product
from unittest.mock import patch

import pytest

from closebell import Store
from closebell.cli import main
from closebell.operators.repair import repair_lines
from closebell.plans import facts
from closebell.plans.repairs import repair_records
from closebell.plans.screening import screen_files
from closebell.schemas import FACTS, MALFORMED_RECORDS, RECORD_REPAIRS, STAGED_PRICES
from closebell.sources.csv_files import read_prices_csv
from closebell.sources.literals import create_literal_df
from closebell.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_CONF,
    TODAY,
    collect_sorted_rows,
    fact,
    failing_write,
    rows,
    settings,
    stock,
    work_done,
    write_tables,
)
from tests.test_screening import write_landing_csv


def line(
    symbol: str = "AAA", day: str = "2026-05-04", volume: str = "1,234,567"
) -> str:
    return f"{symbol},{day},10,12,9,11,10.5,{volume},1,10,3"


def run_repairs(spark, measure_lines: list[str]) -> list[tuple[str, str | None]]:
    """Return the repair outcome and the repaired values for each line of comma-separated measures."""
    records = [
        {
            "record_id": record_id,
            "cell_count": text.count(",") + 3,
            "raw_text": f"AAA,2026-05-04,{text}",
        }
        for record_id, text in enumerate(measure_lines)
    ]
    repaired_df = repair_lines(
        create_literal_df(spark, MALFORMED_RECORDS.ddl, records)
    ).orderBy("record_id")
    return [
        (repair, symbol and ",".join(cell or "" for cell in measures))
        for repair, symbol, _, *measures in rows(
            repaired_df, "repair", *STAGED_PRICES.columns
        )
    ]


def test_repairs_match_hand_computed_results(spark):
    cases = {
        "10,12,9,11,11,1,234,567,1,10,3": ("rejoined", "10,12,9,11,11,1234567,1,10,3"),
        "2,000,2,000,500,500,499.5,900,-1,500,-75,1,500": (
            "rejoined",
            "2000,2000,500,500,499.5,900,-1500,-75,1500",
        ),
        "10,12,9,11,11,1000,1,10,3,,,": ("tidied", "10,12,9,11,11,1000,1,10,3"),
        "10,12,9,11,11,1000,1,10": ("padded", "10,12,9,11,11,1000,1,10,"),
        "10,12,9,11,11,1000,1,3": ("padded", "10,12,9,11,11,1000,1,,3"),
        # Adjusted close or volume could hold the thousands separator (first case) or be missing (second case).
        "10,12,9,11,11,100,200,1,10,3": ("ambiguous", None),
        "10,12,9,11,1000,1,10,3": ("ambiguous", None),
        "10,12,9,11,11,12": ("unconfirmed", None),
        "10,12,9,11,11,1,234,2,10,3": ("unconfirmed", None),
        "10,10,10,10,10.0,1,234,000,0,0": ("unconfirmed", None),
        "10,12,9,11,11,1,23,1,10,3": ("unconfirmed", None),
        ",".join(["123"] * 5000): ("unconfirmed", None),
        "": ("unconfirmed", None),
    }
    assert run_repairs(spark, list(cases)) == list(cases.values())


def brute_force_parses(tokens: list[str]) -> set[str]:
    """Return all consistent parses, trying every choice of delimiter commas or, for short lines, of missing cells."""
    if len(tokens) >= 9:
        splits = combinations(range(1, len(tokens)), 8)
        candidates = [
            [",".join(tokens[start:end]) for start, end in pairwise([0, *split, None])]
            for split in splits
        ]
    else:
        assignments = (
            dict(zip(positions, tokens))
            for positions in combinations(range(9), len(tokens))
        )
        candidates = [
            [cells.get(position, "") for position in range(9)] for cells in assignments
        ]

    def is_consistent(cells: list[str]) -> bool:
        if not all(
            "," not in cell or re.fullmatch(r"-?[1-9]\d{0,2}(,\d{3})+(\.\d*)?", cell)
            for cell in cells
        ):
            return False
        open_price, high, low, close_price, _, _, *reported = (
            float(cell.replace(",", "") or "nan") for cell in cells
        )
        derived = (
            close_price - open_price,
            100 * (close_price - open_price) / (open_price or float("nan")),
            high - low,
        )
        checks = [
            abs(actual - expected) <= 1e-4 and not re.match(r"0\d", cell)
            for actual, expected, cell in zip(reported, derived, cells[6:])
            if cell
        ]
        within_limits = all(
            cell.count(",") <= max_commas
            for cell, max_commas in zip(cells, (2, 2, 2, 2, 2, 6, 2, 1, 2))
        )
        return within_limits and bool(checks) and all(checks)

    return {
        ",".join(cell.replace(",", "") for cell in cells)
        for cells in candidates
        if is_consistent(cells)
    }


def test_repairs_match_brute_force_and_preserve_prices_and_volume(spark):
    rng = random.Random(0)
    malformed_lines = []
    expected_prefixes = []
    for _ in range(400):
        low, open_price, close_price, high = sorted(
            rng.randrange(1, rng.choice([30, 900, 1500])) for _ in range(4)
        )
        adj_close = rng.choice([close_price, close_price - 0.5])
        volume = rng.randrange(10 ** rng.randrange(2, 9))
        values = [
            open_price,
            high,
            low,
            close_price,
            adj_close,
            volume,
            close_price - open_price,
            round(100 * (close_price / open_price - 1), 4),
        ]
        cells = [str(value) for value in (*values, high - low)]
        expected_prefixes.append(",".join(cells[:6]) + ",")
        with_separators = ",".join(f"{value:,}" for value in (*values, high - low))
        plain = ",".join(cells)
        del cells[rng.randrange(9)]
        malformed_lines.append(
            rng.choice(
                [
                    with_separators,
                    with_separators,
                    ",".join(cells),
                    plain[: rng.randrange(1, len(plain))],
                ]
            )
        )

    results = run_repairs(spark, malformed_lines)
    assert {repair for repair, _ in results} == {
        "rejoined",
        "padded",
        "tidied",
        "ambiguous",
        "unconfirmed",
    }
    for text, expected_prefix, (repair, cells) in zip(
        malformed_lines, expected_prefixes, results, strict=True
    ):
        parses = brute_force_parses(text.rstrip(",").split(","))
        if len(parses) == 1:
            assert {cells} == parses and cells.startswith(expected_prefix), text
        else:
            assert (repair, cells) == (
                "ambiguous" if parses else "unconfirmed",
                None,
            ), text


def test_lines_with_unambiguous_delimiters_skip_parse_search(spark):
    cases = {
        "10,12,9,11,10.5,1,234,567,1,10,3": (
            "rejoined",
            "10,12,9,11,10.5,1234567,1,10,3",
        ),
        "1,000.5,1,002,1,1,000.5,8,7,0,0,1,001": (
            "rejoined",
            "1000.5,1002,1,1000.5,8,7,0,0,1001",
        ),
        "10,12,9,11,11,1000,1,10,3,,": ("tidied", "10,12,9,11,11,1000,1,10,3"),
        "10,12,9,11,10.5,1,234,2,10,3": ("unconfirmed", None),
        "10,12,9,11,10.5,1,23,1,10,3": ("unconfirmed", None),
    }
    failing_search = "if(size(pieces) > 0, raise_error('searched'), array(pieces))"
    with patch("closebell.operators.repair._readings", return_value=failing_search):
        assert run_repairs(spark, list(cases)) == list(cases.values())


def test_irregular_digit_grouping_matches_brute_force(spark):
    tokens = ["1", "-12", "0", "012", "123", "1234", "000", "123.5", "123.", ""]
    numbers = [
        ",".join(combination)
        for count in (2, 3)
        for combination in product(tokens, repeat=count)
    ]
    numbers += ["1" + ",234" * groups for groups in range(3, 9)]
    templates = ("10,12,9,11,{},7,1,10,3", "10,12,9,11,9.5,{},1,10,3")
    measure_lines = [
        template.format(number) for template in templates for number in numbers
    ]
    for text, (repair, cells) in zip(
        measure_lines, run_repairs(spark, measure_lines), strict=True
    ):
        parses = brute_force_parses(text.split(","))
        rejection = ("ambiguous" if parses else "unconfirmed", None)
        assert (repair, cells) == (
            ("rejoined", *parses) if len(parses) == 1 else rejection
        ), text


def test_initial_malformed_records_and_unrelated_facts_are_not_shuffled(
    spark, tmp_path
):
    existing_facts = [fact(key, key, 20260504) for key in range(1, 2001)]
    store = Store(
        spark,
        write_tables(
            tmp_path / "store",
            dim_stock=[stock(1, "AAA")],
            fact_stock_prices=existing_facts,
        ),
    )
    records_df = read_prices_csv(
        spark,
        write_landing_csv(
            tmp_path / "prices", STAGED_PRICES.columns, line(), line(day="2026-05-01")
        ),
    )
    records_df = materialize(records_df)
    with work_done(spark) as screening_metrics:
        screen_files(store, records_df)
    with work_done(spark) as repair_metrics:
        assert repair_records(store, TODAY) == {"already_stored": 1, "loaded": 1}
    assert (
        screening_metrics["shuffled"] == 0
        and repair_metrics["shuffled"] < len(existing_facts) / 10
    )


def test_recovers_lines_with_row_id_prefix_after_unclosed_quote(spark):
    raw_text = "\r\n".join(
        [
            f"7,{line(volume='\"1')}",
            "",
            "8,BBB,2026-05-04,1,1,1,1,,2,,,",
            f"9,{line('CCC')}",
        ]
    )
    records = [
        {"record_id": 7, "cell_count": 8, "raw_text": raw_text},
        {"record_id": 8},
    ]
    repaired_df = repair_lines(create_literal_df(spark, MALFORMED_RECORDS.ddl, records))
    assert collect_sorted_rows(
        repaired_df, "record_id", "line_number", "repair", "symbol", "volume"
    ) == [
        (7, 1, "tidied", "AAA", "1"),
        (7, 2, "freed", "BBB", "2"),
        (7, 3, "rejoined", "CCC", "1234567"),
        (8, None, "unconfirmed", None, None),
    ]


def test_repair_inserts_only_missing_facts_and_is_idempotent_after_failure(
    spark, tmp_path
):
    expected_statuses = [
        (line(), "loaded"),
        (line(), "repeated"),
        (line(day="2026-04-30"), "already_stored"),
        (line(day="2026-05-01"), "conflicting"),
        (line(day="2026-05-01", volume="7,000"), "conflicting"),
        (line(day="2021-05-05"), "expired"),
        (line("NEW"), "unknown_symbol"),
        (line(volume="1,23"), "unrepaired"),
    ]
    stocks = [stock(1, "AAA", is_current=False), stock(2, "AAA", version=2)]
    store = Store(
        spark,
        write_tables(
            tmp_path / "store",
            dim_stock=stocks,
            fact_stock_prices=[fact(50, 1, 20260430)],
        ),
    )
    landing_dir = write_landing_csv(
        tmp_path / "prices",
        STAGED_PRICES.columns,
        *(text for text, _ in expected_statuses),
    )
    screen_files(store, read_prices_csv(spark, landing_dir))
    tables_before = dict(store.tables)
    with failing_write(RECORD_REPAIRS.name):
        repair_records(store, TODAY)
    assert Store(spark, store.root).tables == tables_before

    with settings(spark, LARGE_DATA_CONF):
        repair_records(store, TODAY)
    assert (
        rows(store.read(RECORD_REPAIRS).orderBy("record_id"), "line_text", "status")
        == expected_statuses
    )
    assert rows(
        store.read(RECORD_REPAIRS).dropna(subset="price_key"), "record_id", "price_key"
    ) == [(1, 51)]
    assert collect_sorted_rows(
        store.read(FACTS), "price_key", "stock_key", "volume"
    ) == [(50, 1, 1000), (51, 2, 1234567)]
    assert main(["repair", store.root, "--as-of", str(TODAY)]) == 0
    assert Store(spark, store.root).table(FACTS) == store.table(FACTS)


@pytest.mark.parametrize(
    "left_open", [line(volume='"5'), line(volume="5").removesuffix("3") + '"3']
)
def test_load_then_repair_recovers_all_lines_after_unclosed_quote(
    spark, tmp_path, left_open
):
    store = Store(spark, write_tables(tmp_path / "store", dim_stock=[stock(1, "AAA")]))
    valid_lines = [line(day=f"2026-04-0{day}", volume=str(day)) for day in (1, 2, 3)]
    landing_dir = write_landing_csv(
        tmp_path / "prices",
        STAGED_PRICES.columns,
        valid_lines[0],
        left_open,
        *valid_lines[1:],
        "",
    )
    facts.reload_facts(store, read_prices_csv(spark, landing_dir), TODAY)
    assert repair_records(store, TODAY) == {"loaded": 3}
    assert rows(store.read(FACTS).orderBy("price_key"), "volume") == [
        (1,),
        (5,),
        (2,),
        (3,),
    ]


def test_repair_is_noop_without_malformed_records(spark, empty):
    store = Store.working_copy(spark, empty)
    assert not repair_records(store, TODAY) and store.read(RECORD_REPAIRS).isEmpty()
