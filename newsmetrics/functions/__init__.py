"""Column functions: text matching, JSON field access and zone-independent time parsing."""
