"""Reusable DataFrame operators: top-n per group, keyed merge, row history,
quality checks, exact in-group ranks and connected components."""
