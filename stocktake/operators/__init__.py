"""Generic DataFrame operators with no inventory logic that preserve parallelism on skewed data."""
