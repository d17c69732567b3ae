"""Column expressions: labels, calendar keys, text parsers and price tiers."""
