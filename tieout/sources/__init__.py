"""Reading, staging and storing the canonical tables."""
