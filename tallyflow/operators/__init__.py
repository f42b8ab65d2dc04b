"""DataFrame operators: parsing, tokens, running aggregates, windows, routing."""
