"""Column-level building blocks: SQL expressions and a few vectorized numeric functions."""
