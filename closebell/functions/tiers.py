"""Classify companies into market capitalisation tiers."""

# Minimum market capitalisation in dollars for each tier, in descending order.
TIER_LOWER_BOUNDS = {
    "Mega-cap": 200_000_000_000,
    "Large-cap": 10_000_000_000,
    "Mid-cap": 2_000_000_000,
    "Small-cap": 300_000_000,
    "Micro-cap": 0,
}
UNKNOWN_TIER = "Unknown"


def cap_tier(market_cap: str) -> str:
    """Build a SQL expression that maps a market cap to its tier name.

    Zero and null map to the unknown tier, and negative values to the smallest tier.
    """
    *larger_tiers, smallest_tier = TIER_LOWER_BOUNDS
    when_clauses = " ".join(
        f"when {market_cap} >= {TIER_LOWER_BOUNDS[tier]} then '{tier}'"
        for tier in larger_tiers
    )
    return f"case when coalesce({market_cap}, 0) = 0 then '{UNKNOWN_TIER}' {when_clauses} else '{smallest_tier}' end"
