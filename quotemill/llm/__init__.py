"""Text preprocessing for model training: filtering, deduplication, scoring, formatting, mixing and packing.

DataFrame operators read only the columns listed in their docstrings and ignore all others, regardless of name.
Per-text operators are column functions, so their results can be added to a DataFrame without a join.
"""
