"""Column expressions: calendar buckets, exact ratios, byte lengths."""
