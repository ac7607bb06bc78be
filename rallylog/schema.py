"""Input schemas and constants for the values emitted by scoring consoles."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_PLAYER_SCHEMA = build_struct(player1Country=TEXT, player1Id=TEXT)

# Event document schema. Every field may be absent or null; dates and times are kept as strings.
DOCUMENT_SCHEMA = build_struct(
    delayStatus=TEXT,
    details=build_struct(pointType=TEXT, scoredBy=TEXT),
    eventElementType=TEXT,
    faultType=TEXT,
    matchStatus=build_struct(
        courtNum=LONG,
        firstServer=TEXT,
        matchState=build_struct(
            challengeEnded=TEXT,
            evaluationStarted=TEXT,
            locationTimestamp=TEXT,
            playerId=LONG,
            state=TEXT,
            team=TEXT,
            treatmentEnded=TEXT,
            treatmentLocation=TEXT,
            treatmentStarted=TEXT,
            won=TEXT,
        ),
        numSets=LONG,
        scoringType=TEXT,
        teamAPlayer1=TEXT,
        teamAPlayersDetails=_PLAYER_SCHEMA,
        teamBPlayer1=TEXT,
        teamBPlayersDetails=_PLAYER_SCHEMA,
        tieBreakType=TEXT,
        tossChooser=TEXT,
        tossWinner=TEXT,
        umpire=TEXT,
        umpireCode=TEXT,
        umpireCountry=TEXT,
    ),
    matchTime=TEXT,
    nextServer=build_struct(team=TEXT),
    numOverrules=LONG,
    playerId=LONG,
    reason=TEXT,
    score=build_struct(
        currentGameScore=build_struct(gameType=TEXT, pointsA=TEXT, pointsB=TEXT),
        currentSetScore=build_struct(gamesA=LONG, gamesB=LONG),
        overallSetScore=build_struct(setsA=LONG, setsB=LONG),
        previousSetsScore=ArrayType(
            build_struct(
                gamesA=LONG,
                gamesB=LONG,
                tieBreakScore=build_struct(pointsA=LONG, pointsB=LONG),
            )
        ),
    ),
    seqNum=LONG,
    server=build_struct(team=TEXT),
    team=TEXT,
    time=TEXT,
    timestamp=TEXT,
    won=TEXT,
)

# Input table schemas.
LOG_SCHEMA = build_struct(
    row_id=LONG, match_id=LONG, message_id=LONG, match_element=TEXT
)
FEED_SCHEMA = build_struct(
    record_id=LONG,
    shard=TEXT,
    arrived_at=TIMESTAMP,
    match_id=LONG,
    message_id=LONG,
    match_element=TEXT,
)
EXPORT_ARCHIVE_SCHEMA = build_struct(
    file_id=LONG, delivered_at=TIMESTAMP, csv_text=TEXT
)
FIELD_RULES_SCHEMA = build_struct(
    rule_id=LONG,
    event_type=TEXT,
    field_path=TEXT,
    is_required=BooleanType(),
    allowed_values=ArrayType(TEXT),
    min_value=LONG,
    max_value=LONG,
)

# Key columns for messages and log rows, and the sort order of the feed.
MESSAGE_KEY = ("match_id", "message_id")
LOG_IDS = ("row_id", *MESSAGE_KEY)
FEED_ORDER = ("arrived_at", "record_id")

# Event types.
POINT_STARTED = "PointStarted"
POINT_FAULT = "PointFault"
POINT_LET = "PointLet"
POINT_SCORED = "PointScored"
PHYSIO_CALLED = "PhysioCalled"
STATUS_UPDATE = "MatchStatusUpdate"
MATCH_FINISHED = "MatchFinished"
UMPIRE_OVERRULE = "UmpireOverrule"
CODE_VIOLATION = "CodeViolation"
TIME_ANNOUNCEMENT = "TimeAnnouncement"

SERVE_RESULTS = (POINT_FAULT, POINT_LET, POINT_SCORED)
OUTCOME_TYPES = (*SERVE_RESULTS, PHYSIO_CALLED)
PLAY_TYPES = (POINT_STARTED, *OUTCOME_TYPES, STATUS_UPDATE)
EVENT_TYPES = (
    *PLAY_TYPES,
    MATCH_FINISHED,
    UMPIRE_OVERRULE,
    CODE_VIOLATION,
    TIME_ANNOUNCEMENT,
)

# States of a status update.
PLAYERS_ARRIVE = "PlayersArriveOnCourt"
CHALLENGE_DECIDED = "ChallengeDecided"
MEDICAL_TREATMENT = "MedicalTreatment"

# Teams, point types, fault types, game types, and standard game scores in ascending order.
TEAM_A, TEAM_B = TEAMS = ("TeamA", "TeamB")
ACE, DOUBLE_FAULT = "Ace", "DoubleFault"
NET, OUT, FOOT_FAULT = "Net", "Out", "FootFault"
STANDARD_GAME = "StandardGame"
TIE_BREAK = "TieBreak"
GAME_POINTS = ("0", "15", "30", "40", "AD")
