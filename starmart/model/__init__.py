"""Schema definitions for the operational tables, the feeds and the star schema."""
