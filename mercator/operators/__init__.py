"""Operators: admission rules, cleaning, filters, aggregates, orderings and statistics."""
