"""Column-level building blocks: predicates, rates and join helpers."""
