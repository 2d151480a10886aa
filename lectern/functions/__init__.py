"""Column expressions: text, numbers, dates, hash buckets and business rules."""
