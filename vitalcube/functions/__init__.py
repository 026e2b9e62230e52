"""Column expressions: cleaning, rule scores, findings and model scoring."""
