"""Parse raw, unvalidated point-of-sale (POS) text exports into typed rows."""
