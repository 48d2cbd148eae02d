"""JVM-native column expressions for parsing raw strings, date keys, exact rounding and market cap tiers."""
