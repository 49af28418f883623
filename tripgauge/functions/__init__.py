"""Column expressions for timestamps, text, JSON payloads, predicates and estimate errors."""
