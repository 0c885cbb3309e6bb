"""Column expressions: the counting rules, date arithmetic, measures and text parsing."""
