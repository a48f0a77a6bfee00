"""Column expressions for text cleaning, amount and month parsing, ratios and timelines.

All use built-in Spark functions and return the same result with ANSI mode on or off.
"""
