"""The market load against a row-by-row Python decoder of the same messages."""

import os

import pytest

from brute import decoded_messages
from helpers import diff_rows, rows
from marketlane.operators.decode import decoded_market_messages
from marketlane.schemas import MARKET_DOCUMENT_FIELDS
from marketlane.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_market_load_matches_row_by_row_decoder(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    expected = decoded_messages(os.path.join(folder, "market_messages.parquet"))
    actual = rows(decoded_market_messages(read_table(spark, folder, "market_messages")))
    assert len(actual) == len(expected)
    by_id = {}
    for r in actual:
        by_id.setdefault((r["partition"], r["offset"]), r)
    problems = []
    for e in expected:
        a = by_id[(e["partition"], e["offset"])]
        p = diff_rows(e, a, MARKET_DOCUMENT_FIELDS)
        if p:
            problems.append(((e["partition"], e["offset"]), p))
    assert not problems, problems[:5]
