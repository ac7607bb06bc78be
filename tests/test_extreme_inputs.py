"""Tests for empty inputs and data type boundary values."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from itertools import cycle, product

import pytest

from rallylog import schema
from rallylog.definitions import list_sql_jobs
from rallylog.jobs import JOBS
from tests.messy import USER_LOG_SCHEMA
from tests.support import (
    FAULT,
    PHYSIO,
    START,
    make_arrival,
    assert_same_rows,
    make_event,
    make_point,
    make_serve,
    run_jobs_concurrently,
    run_reference_sql,
    write_parquet,
)

LEAST, MOST = -(2**63), 2**63 - 1


def write_tables(data_dir, messages: list[tuple], timestamps: list[datetime]) -> str:
    ids = [LEAST, MOST, *range(len(messages))]
    records = list(zip(ids, cycle(timestamps), messages))
    exports = [
        (
            n,
            ts,
            f',match_id,message_id,match_element\n{MOST},{match_id},{message_id},"{{}}"',
        )
        for n, ts, (match_id, message_id, _) in records[:3]
    ]
    tables = {
        "keystrokes": ([(n, *message) for n, _, message in records], schema.LOG_SCHEMA),
        "feed_records": (
            [(n, "", ts, *message) for n, ts, message in records],
            schema.FEED_SCHEMA,
        ),
        "export_files": (exports, schema.EXPORT_ARCHIVE_SCHEMA),
        "events": (
            [(n, ts, message[0], "click") for n, ts, message in records],
            USER_LOG_SCHEMA,
        ),
        "field_rules": (
            [(n, None, "seqNum", True, [], MOST, LEAST) for n, _, _ in records[:1]],
            schema.FIELD_RULES_SCHEMA,
        ),
    }
    for name, (rows, table_schema) in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, table_schema)
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), [], [START])


@pytest.fixture(scope="module")
def extreme_data(tmp_path_factory) -> str:
    games = {"gamesA": MOST, "gamesB": LEAST}
    score = {
        "currentGameScore": {
            "gameType": "StandardGame",
            "pointsA": "AD",
            "pointsB": "AD",
        },
        "currentSetScore": games,
        "overallSetScore": {"setsA": MOST, "setsB": LEAST},
        "previousSetsScore": [games] * 500,
    }
    ace = make_point("TeamA", "Ace", score=score)
    fastest_serve = make_serve(serveSpeedKph=1e308, seqNum=MOST)
    play_events = [
        fastest_serve,
        FAULT,
        make_serve(seqNum=LEAST),
        ace,
        make_serve(),
        ace,
    ]
    events = [
        make_arrival(),
        *play_events,
        {**PHYSIO, "team": "TeamA"},
        make_event("MatchFinished", won="TeamA"),
    ]
    message_ids = [LEAST, *range(MOST - len(events) + 2, MOST + 1)]
    event_times = cycle(
        ["0001-01-01T00:00:00.000+14:00", "9999-12-31T23:59:59.999-12:00"]
    )
    messages = [
        (
            match_id,
            message_id,
            json.dumps({**document, "timestamp": next(event_times), "\0": "\0"}),
        )
        for match_id, (message_id, document) in product(
            [LEAST, 0, MOST], zip(message_ids, events)
        )
    ]
    arrival_times = [datetime(year, 1, 1, tzinfo=UTC) for year in (2, 1970, 9999)]
    return write_tables(tmp_path_factory.mktemp("extreme"), messages, arrival_times)


@pytest.fixture(scope="module")
def results(request, spark, empty_data, extreme_data):
    data_dirs = (empty_data, extreme_data)
    return run_jobs_concurrently(
        request, lambda job: [JOBS[job](spark, path).toArrow() for path in data_dirs]
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows_and_extreme_input_does_not_fail(results, job):
    empty_result, extreme_result = results[job].result()
    assert_same_rows(empty_result, extreme_result[:0])


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_reference_sql_on_extreme_values(results, extreme_data, job):
    _, extreme_result = results[job].result()
    assert_same_rows(extreme_result, run_reference_sql(extreme_data, job))
