"""Column-level building blocks: the geometry struct, predicates, measures, text."""
