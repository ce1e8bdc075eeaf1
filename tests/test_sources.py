"""Tests for data sources: lossless round trips of lake files and rejection of malformed input."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from starmart.model.operational import BRANDS, CUSTOMERS
from starmart.sources.files import FORMATS, FileSource, read_lake, write_lake
from tests.samples import SHOP_DATE, TEXTS, make_order_change
from tests.support import make_dataframe, rows, settings

EDGE_CASE_TEXTS = [
    *TEXTS,
    *[None, '"', '""', '"a', 'a"', '\\"', '",', "\\", "\\N", "null", "#"],
    *["\r", "\n", "\r\n", "\n\n"],
    *[
        f"{char}a{char}"
        for char in map(chr, [*range(33), 0x7F, 0x85, 0x2028, 0xFEFF, 0xFFFF])
    ],
    *["\0", "é", "x" * 100_000],
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, file_format):
    data = [
        (customer_id, *[text] * 8) for customer_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    path = str(tmp_path / "customers")
    write_lake(make_dataframe(spark, CUSTOMERS, data), path, file_format)
    assert rows(read_lake(spark, path, CUSTOMERS, file_format)) == data


@pytest.mark.parametrize("file_format", FORMATS)
@pytest.mark.parametrize("name", ["order_changes", "order_items"])
def test_round_trip_preserves_all_data_types(
    spark, awkward, tmp_path, name, file_format
):
    write_lake(awkward.read(name), f"{tmp_path}/{name}.{file_format}", file_format)
    lake = FileSource(spark, str(tmp_path), file_format)
    assert rows(lake.read(name)) == rows(awkward.read(name))


def test_malformed_record_raises_instead_of_returning_null(spark, tmp_path):
    # Synthetic CSV file with a non-numeric ID.
    (tmp_path / "brands.csv").write_text("brand_id,brand_name\none,Acme\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_lake(spark, str(tmp_path / "brands.csv"), BRANDS, "csv").collect()


def test_reordered_csv_header_raises_instead_of_swapping_columns(spark, tmp_path):
    (tmp_path / "brands.csv").write_text("brand_name,brand_id\n501,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_lake(spark, str(tmp_path / "brands.csv"), BRANDS, "csv").collect()
