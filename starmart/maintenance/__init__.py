"""Incrementally update stored tables from change feeds, without a full reload."""
