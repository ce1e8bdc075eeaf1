"""Structured Streaming jobs that incrementally update stored tables from the feeds.

The feeds contain duplicates and rows that arrive days late. Late data must not be dropped, so the
jobs set no watermark. Stateful jobs keep one small row per order or store-product pair, on disk
in RocksDB.
"""
