"""Column expressions: feed parsing, date keys, portfolio measures and loan rules."""

from lendspark.functions import dates, measures, parsing, rules

__all__ = ["dates", "measures", "parsing", "rules"]
