"""Star schema dimension and fact tables, derived from the operational tables."""
