"""Reusable DataFrame operators: distance join, nearest in group, order-dependent acceptance,
dense numbering, lineage cutting for iterative jobs."""
