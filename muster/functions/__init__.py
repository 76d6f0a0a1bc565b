"""Column expressions for dates, text, report parsing, workout classification and calendar HTML."""
