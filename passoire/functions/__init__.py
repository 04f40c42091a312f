"""Column expressions: lenient parsing, scoring formulas and text folding."""
