"""Column expressions: date parsing, condition text, feature encoders."""
