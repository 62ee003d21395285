"""Reusable DataFrame operators: flatten, pivot, ordered string aggregation,
latest-row selection, ranking, graph algorithms and set similarity."""
