"""Discover named queries: the functions taking (spark, data_dir) in each ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "warehouse",
    "plans",
    "reports",
    "lake",
    "integrity",
    "maintenance",
    "streaming",
    "analytics",
    "ml",
    "recipes",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"starmart.{package}.queries")
        queries |= {
            name: member
            for name, member in vars(module).items()
            if _is_query(name, member)
        }
    return queries


def _is_query(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]
