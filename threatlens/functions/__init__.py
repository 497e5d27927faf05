"""Column expressions: cleaning rules and JSON log field rules."""
