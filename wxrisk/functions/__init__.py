"""Column-level building blocks: payload parsing, hazard flags, geodesy, text."""
