"""Batch enforcement of database integrity constraints: audits, cascades and repairs."""
