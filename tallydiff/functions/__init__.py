"""Column expressions for tokenizing text and parsing numbers, dates and JSON."""
