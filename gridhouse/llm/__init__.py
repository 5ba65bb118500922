"""Operators that clean, deduplicate, filter and pack text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; ``gridhouse.llm.queries`` applies them to
whole tables. Nothing else in the library imports this subpackage.
"""
