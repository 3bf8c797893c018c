"""Generic DataFrame operators: rules, de-duplication, survivorship, keys, aggregates."""
