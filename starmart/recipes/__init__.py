"""Worked examples for migrating warehouse SQL to this library.

Each recipe demonstrates one SQL construct with a small query over the full source, and the ``sql``
directory holds the equivalent SQL. For several constructs, the naive Spark translation silently
returns wrong results or runs in a single task; the docstrings point out these pitfalls.
"""
