"""Column expressions: guarded ratios, JSON type checks and text keys."""
