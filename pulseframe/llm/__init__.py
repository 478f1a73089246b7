"""Training-data operators: filtering, deduplicating, mixing, formatting and tokenising text."""
