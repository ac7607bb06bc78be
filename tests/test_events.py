"""Tests for deduplicating the versions of a message into a single event."""

from __future__ import annotations

import json

import pytest

from rallylog import schema
from rallylog.functions.play import is_type
from rallylog.plans.events import read_match_events, with_documents
from tests.support import FAULT, LET, make_df

A_LET = json.dumps(LET)
A_FAULT = json.dumps(FAULT)
# Versions of each message in arrival order. The truncated JSON is synthetic test data.
VERSIONS = {
    1: [A_LET, A_LET],
    2: [A_LET, A_FAULT],
    3: [A_FAULT, A_LET],
    4: [A_LET, A_FAULT[:-1], None],
    5: [A_LET, json.dumps({**FAULT, "reason": "no PointLet"})],
    6: [A_LET, "{}"],
    7: [A_LET.replace("L", "\\u004c")],
    None: [A_LET],
}


@pytest.mark.parametrize("is_typed", [False, True])
def test_keeps_latest_parseable_version(spark, is_typed):
    messages = [
        (1, message_id, text)
        for message_id, texts in VERSIONS.items()
        for text in texts
    ]
    log_df = make_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(messages)],
        schema.LOG_SCHEMA,
    )
    source_df = with_documents(log_df) if is_typed else log_df
    let_events = read_match_events(spark, source_df).where(is_type("PointLet"))
    assert sorted(let_events.rows().collect()) == [
        (1, n, "PointLet") for n in (1, 3, 4, 7)
    ]
