"""Random input tables in which every kind of dirt is common.

Everything here, including the names and the deliberately corrupted text, is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import timedelta, timezone
from pathlib import Path
from random import Random

from rallylog import schema
from rallylog.schema import TIMESTAMP, LONG, TEXT, build_struct
from tests.support import START, write_parquet

SKEWED_MATCH_ID = 9999
USER_LOG_SCHEMA = build_struct(
    event_id=LONG, ts=TIMESTAMP, user_id=LONG, event_type=TEXT
)

_MATCH_IDS = [*range(1, 22), -5, 0, 2**40, 2**63 - 1]
_EVENT_TYPES = [
    *["PointStarted", "PointScored", "PointScored"] * 4,
    *["PointFault", "MatchStatusUpdate"] * 3,
    *["PointLet", "PhysioCalled", "MatchFinished", "UmpireOverrule", "pointscored", ""],
]
_TEAMS = [*["TeamA", "TeamB"] * 8, "teamb", "TeamA ", ""]
_POINTS = [*["0", "0", "0", "15", "30", "40", "40", "AD"] * 3, 15, "7"]
_STATES = [
    *["PlayersArriveOnCourt", "ChallengeDecided"] * 2,
    "Warmup",
    "MedicalTreatment",
]
_TEXTS = [
    "O'Neil",
    'the "Wall"',
    "back\\slash",
    "two\nlines",
    "Zoë 🎾",
    "zoë",
    "",
    "PointLet",
]
_PLAYER_IDS = ["P1", "P2", "P3", "p1", "É", "", 17]
_MISTYPED_VALUES = [None, None, "7", "", 1.5, True, [], [1, {"a": 2}], {"x": "y"}]
_UNREADABLE_TEXTS = [
    None,
    "",
    " ",
    "[]",
    "null",
    "42",
    "keepalive",
    '[{"seqNum": 1}]',
    "{'a': NaN}",
]


def write_data_folder(folder: Path, seed: int) -> None:
    random = Random(seed)
    row_ids = random.sample(range(-100, 10**6), 3000)
    log = [
        (row_id, *message)
        for row_id, message in zip(row_ids, generate_messages(random, len(row_ids)))
    ]
    write_parquet(folder / "keystrokes.parquet", log, schema.LOG_SCHEMA)
    write_parquet(
        folder / "feed_records.parquet", _feed(random, log), schema.FEED_SCHEMA
    )
    write_parquet(
        folder / "export_files.parquet",
        _generate_exports(random),
        schema.EXPORT_ARCHIVE_SCHEMA,
    )
    write_parquet(
        folder / "field_rules.parquet", _make_field_rules(), schema.FIELD_RULES_SCHEMA
    )
    write_parquet(
        folder / "events.parquet", _generate_user_log(random), USER_LOG_SCHEMA
    )


def generate_messages(random: Random, count: int) -> list[tuple]:
    """Ids and text. One match holds nearly half the rows, and one of its messages a tenth."""
    rows: list[tuple] = []
    while len(rows) < count:
        roll = random.random()
        if roll < 0.05 and rows:
            rows.append(random.choice(rows))
            continue
        if roll < 0.15:
            match_id, message_id = SKEWED_MATCH_ID, 77
        elif roll < 0.5:
            match_id = SKEWED_MATCH_ID
            message_id = random.randrange(2500)
        else:
            match_id = random.choice(_MATCH_IDS)
            message_id = random.randrange(-3, 120)
        if random.random() < 0.03:
            message_id += random.choice([-(2**35), 2**17, 2**33])
        text = _text(random, _generate_document(random, match_id, message_id))
        rows.append(
            (
                _maybe_null(random, match_id, 0.06),
                _maybe_null(random, message_id, 0.03),
                text,
            )
        )
    return rows


def _generate_document(random: Random, match_id: int, message_id: int) -> dict:
    pick = random.choice
    event_type = pick(_EVENT_TYPES)
    seconds = (
        match_id % 23 * 50_000 + message_id % 4000 * 20 + random.randrange(-3, 3) * 7.5
    )
    zone = timezone(timedelta(minutes=pick([0, 0, 330, -600])))
    moment = (START + timedelta(seconds=seconds)).astimezone(zone)
    written = moment.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    no_instants = ["2025-02-30T10:00:00.000Z", written[:19], f"{written}\n", "soon"]
    document = {
        "eventElementType": event_type,
        "seqNum": message_id + pick([0, 0, 0, 0, -2, 1]),
        "timestamp": pick(no_instants) if random.random() < 0.05 else written,
        "server": {"team": pick(_TEAMS)},
        "nextServer": {"team": pick(_TEAMS)},
        "team": pick(_TEAMS),
        "won": pick(_TEAMS),
        "reason": pick(_TEXTS),
        "faultType": pick(["Net", "Out", "FootFault", "net"]),
        "serveSpeedKph": pick([0, -1, 150, 187.25, "190", None]),
    }
    if event_type == "PointScored" or random.random() < 0.1:
        point_type = pick(["Ace", "Ace", "DoubleFault", "Rally", "ACE"])
        document["details"] = {"scoredBy": pick(_TEAMS), "pointType": point_type}
        document["score"] = _generate_score(random)
    if event_type == "MatchStatusUpdate" or random.random() < 0.05:
        document["matchStatus"] = _generate_status(random)
    document = _corrupt_fields(random, document)
    if random.random() < 0.05:
        document["console"] = {
            "build": pick([7, "", None]),
            "Build": pick([1, 2.0]),
            "tags": pick([[], [["a"], None]]),
            "odd name's": pick([True, None]),
            "a": {"b": {"c": {"d": {"e": {"f": {"g": [{"h": 1}]}}}}}},
        }
    return document


def _generate_score(random: Random) -> dict:
    def games() -> dict:
        return {"gamesA": random.randrange(5, 8), "gamesB": random.randrange(5, 8)}

    def finished_set() -> dict:
        tie_break = {
            "pointsA": random.randrange(6, 9),
            "pointsB": random.randrange(6, 9),
        }
        return {**games(), "tieBreakScore": _maybe_null(random, tie_break, 0.4)}

    return {
        "currentGameScore": {
            "gameType": random.choice([*["StandardGame"] * 9, "TieBreak"]),
            "pointsA": random.choice(_POINTS),
            "pointsB": random.choice(_POINTS),
        },
        "currentSetScore": games(),
        "overallSetScore": {"setsA": random.randrange(2), "setsB": random.randrange(2)},
        "previousSetsScore": [
            _maybe_null(random, finished_set(), 0.1) for _ in range(random.randrange(4))
        ],
    }


def _generate_status(random: Random) -> dict:
    pick = random.choice
    status = {
        "matchState": {
            "state": pick(_STATES),
            "won": pick(["Yes", "No", "yes"]),
            "treatmentLocation": pick(["OnCourt", "OffCourt", None]),
        },
        "umpireCode": pick(["U1", "U2", None]),
        "courtNum": random.randrange(20),
    }
    for side in "AB":
        details = {
            "player1Id": pick(_PLAYER_IDS),
            "player1Country": pick(["XA", "XA", None]),
        }
        status[f"team{side}Player1"] = pick([*_TEXTS[:2], None])
        status[f"team{side}PlayersDetails"] = details
    return status


def _corrupt_fields(random: Random, value: object) -> object:
    """Drop some fields and give others a value of the wrong kind, at any depth."""

    def member(inner: object) -> object:
        return (
            random.choice(_MISTYPED_VALUES)
            if random.random() < 0.015
            else _corrupt_fields(random, inner)
        )

    if isinstance(value, list):
        return [member(element) for element in value]
    if isinstance(value, dict):
        return {
            name: member(inner)
            for name, inner in value.items()
            if random.random() > 0.015
        }
    return value


def _text(random: Random, document: dict) -> str | None:
    text = random.choice(
        [json.dumps(document), json.dumps(document, ensure_ascii=False, indent=1)]
    )
    roll = random.random()
    if roll < 0.4:
        return _to_single_quoted_json(document)
    if roll < 0.45:
        return text.replace('"P', '"\\u0050')
    if roll < 0.47:
        return random.choice(_UNREADABLE_TEXTS)
    if roll < 0.49:
        return text[: random.randrange(len(text))]
    if roll < 0.51:
        return json.dumps({**document, "nextServer": {"team": "bare"}}).replace(
            '"bare"', "None"
        )
    return text


def _to_single_quoted_json(value: object) -> str:
    if isinstance(value, dict):
        members = [
            f"{_to_single_quoted_json(name)}: {_to_single_quoted_json(v)}"
            for name, v in value.items()
        ]
        return "{" + ", ".join(members) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_to_single_quoted_json, value)) + "]"
    return repr(value) if isinstance(value, str) else json.dumps(value)


def _feed(random: Random, log: list[tuple]) -> list[tuple]:
    sent = generate_messages(random, 1200) + [
        row[1:] for row in random.sample(log, 100)
    ]
    sent.sort(key=lambda message: (message[1] or 0) + random.gauss(0, 3))
    records, clock = [], START
    for record_id, message in zip(random.sample(range(10**6), len(sent)), sent):
        clock += timedelta(seconds=random.choice([0, 0, 0.000_001, 20, 100, 300]))
        records.append((record_id, f"shard-{random.randrange(2)}", clock, *message))
    records += random.sample(records, 60)
    random.shuffle(records)
    return records


def _generate_exports(random: Random) -> list[tuple]:
    texts = [
        _generate_csv(random, generate_messages(random, size))
        for size in (0, 0, 1, 40, 150, 200, 300, 300)
    ]
    texts.append(texts[4])
    file_ids = random.sample(range(-3, 50), len(texts))
    return [
        (file_id, START + timedelta(microseconds=random.randrange(4)), text)
        for file_id, text in zip(file_ids, texts)
    ]


def _generate_csv(random: Random, records: list[tuple]) -> str:
    def written(number: int | None) -> str:
        if number is None:
            return ""
        odd = [
            f" {number} ",
            f"{number:+05d}",
            f'"{number}"',
            f"{number}.0",
            "n/a",
            "9" * 20,
            "٣",
        ]
        return random.choice(odd) if random.random() < 0.1 else str(number)

    lines = [",match_id,message_id,match_element"]
    for index, (match_id, message_id, text) in enumerate(records):
        quoted = "" if text is None else '"' + text.replace('"', '""') + '"'
        first = "#7" if index == 7 else str(index)
        fields = [first, written(match_id), written(message_id), quoted]
        width = random.choice([*[4] * 40, 1, 2, 3, 5])
        lines += [
            ",".join([*fields, "extra"][:width]),
            *[""] * (random.random() < 0.02),
        ]
    endings = random.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    text = "".join(line + random.choice(endings) for line in lines)
    return random.choice([text, text.rstrip("\r\n")])


def _make_field_rules() -> list[tuple]:
    rules = [
        (
            None,
            "eventElementType",
            True,
            ["PointStarted", "PointScored", None],
            None,
            None,
        ),
        (None, "seqNum", True, None, 0, 2000),
        (None, "server.team", False, ["TeamA", "TeamB"], 5, 6),
        ("", "reason", True, [], None, None),
        ("PointScored", "score.currentSetScore.gamesA", True, ["5", "6"], 6, None),
        ("PointScored", "score.currentGameScore.pointsA", False, None, 20, 30),
        ("PointScored", "score.previousSetsScore", True, None, None, None),
        ("PointScored", "score.previousSetsScore.gamesA", True, None, None, None),
        ("MatchStatusUpdate", "matchStatus.courtNum", False, None, None, 16),
        ("MatchStatusUpdate", "matchStatus", True, None, None, None),
        ("BallsChanged", "time", True, None, None, None),
        (None, "serveSpeedKph", True, None, None, None),
        (None, "SEQNUM", True, None, None, None),
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]


def _generate_user_log(random: Random) -> list[tuple]:
    kinds = ["view", "click", "click", "error", "purchase", "Error", None]
    return [
        (
            random.randrange(12),
            _maybe_null(
                random, START + timedelta(microseconds=random.randrange(15)), 0.1
            ),
            random.choice([1, 1, 1, 1, 2, 3, 4, 5, None]),
            random.choice(kinds),
        )
        for _ in range(1200)
    ]


def _maybe_null(random: Random, value: object, chance: float) -> object:
    return None if random.random() < chance else value
