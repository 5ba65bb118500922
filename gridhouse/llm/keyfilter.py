"""The filter for join keys, as the text jobs use it."""

from gridhouse.operators.keyfilter import mark_possible

__all__ = ["mark_possible"]
