"""Random tables generated from small pools of edge-case values. All names, numbers and corrupt values are synthetic.

The pools are small so that duplicates and rounding ties are common. The symbol ``HOT`` is a skewed key that accounts
for about a third of the rows.
"""

import json
import random
from datetime import date, timedelta

from closebell.functions.dates import OPEN_END_DATE
from closebell.schemas import LOOKUP_KEYS, MEASURE_COLUMN_MAP

NAN, INFINITY = float("nan"), float("inf")
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)

SYMBOLS = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "GGG",
    "aaa",
    "ÄÖ",
    "ＺZ",
    "😀",
    "TOOLONGSYMBOL",
]
SECTORS = ["Technology", "Energy", "Energy", "Ores, Salts", "Technology", "Idle"]
INDUSTRIES = [None, "Chips", "Wells", 'Mines "deep"']
PRICES = [
    None,
    "0",
    "0.0001",
    "1",
    "1.005",
    "2.5",
    "3",
    "10",
    "10.015",
    "12.3450",
    "-4",
    "99999999.9999",
]
RETURNS = [
    None,
    "0",
    "0",
    "0.0001",
    "-0.0001",
    "0.0002",
    "1.005",
    "-2.5",
    "3.3333",
    "9999.9999",
]
VOLUMES = [
    None,
    0,
    -5,
    1,
    2,
    5_000,
    15_000,
    5_000_000,
    500_000_000,
    500_000_001,
    2**62,
    2**63 - 1,
]
BOUNDARY_DAYS = [
    date.fromisoformat(day)
    for day in """2018-01-01 2020-02-29 2021-05-05 2021-05-06 2022-03-05 2022-12-30 2023-05-05 2023-05-06 2024-01-31
    2024-02-29 2025-03-31 2025-08-29 2026-01-01 2026-04-01 2026-04-13 2026-05-05 2030-12-31""".split()
]
DAYS = BOUNDARY_DAYS + [date(2024, 12, 2) + timedelta(days) for days in range(50)]
BAD_DATE_KEYS = [
    0,
    -20240101,
    20171231,
    20230229,
    20241301,
    20240100,
    20310101,
    2**31 - 1,
]
EDGE_CASE_NUMBERS = [
    *(None, "", " ", "nan", "inf", "N/A", "1,200", "1d", "0x10", "1e", ".", "١٢"),
    *(
        "0",
        "-0.00004",
        "+.5",
        "5.",
        "0.00005",
        "-7.00005",
        "2.5e+09",
        "125E-2",
        "1e-12",
        "12.7",
        "-12.7",
    ),
    *(
        "9999.99994",
        "9999.99995",
        "99999999.99994",
        "99999999.99995",
        "500000000.9",
        "500000001",
    ),
    *(
        "9223372036854775807",
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808",
        "1e+19",
    ),
]
MARKET_CAPS = [
    *"200000000000 199999999999.9 1e10 2e9 300000000 299999999 -5 0 1e19 nan 0.5".split(),
    None,
]
COUNTRIES = [
    "United States",
    "US",
    "UK",
    "Australia",
    "USA",
    "india",
    "Upper Marrow",
    "Upper Marrak",
    "Far North Isle",
]
