"""Column functions: text folding and slugs, classification rules, dates."""
