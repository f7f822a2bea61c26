"""Column expressions: number formats, text extraction, JSON binding and dates."""
