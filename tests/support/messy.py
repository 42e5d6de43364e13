"""A small dataset covering every data quality issue that the table schemas allow.

All data is synthetic, including the deliberately corrupted strings and setup feed lines.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

UNKNOWN_ID = 9_999

# ID of an incoming ballot that is already referenced by a recorded mark with no ballot header.
_LATE_ARRIVING_BALLOT_ID = 5_000

PRECINCTS = [
    *["Mail"] * 8,
    *["North", "South"] * 3,
    None,
    "",
    " north ",
    "Caf\u00e9",
    "Cafe\u0301",
    'a, "b"\nc',
    "a\r\nb\r",
    "#1\\",
    '""',
    "null",
    "\U0001f5f3" * 3_000,
]

# Maps each contest ID to (number of candidacies, election ID).
_CONTESTS = {
    1: (6, 1),
    2: (13, 1),
    3: (4, 1),
    4: (1, 1),
    5: (3, 2),
    6: (0, 2),
    7: (3, 1),
}
_CONTESTS |= {
    8: (5, 3),
    9: (3, 3),
    10: (2, 4),
    11: (3, None),
    12: (2, UNKNOWN_ID),
    13: (2, 1),
}
_SLATES = {
    oie: [100 * oie + i for i in range(size)] for oie, (size, _) in _CONTESTS.items()
}


def make_messy_tables(seed=1):
    rng = random.Random(seed)
    return {
        **_make_setup_tables(rng),
        **_make_recorded_tables(rng),
        "tabulationresult": _make_stored_rounds(rng),
        "incoming_ballot": _make_incoming_ballots(rng),
        "setup_feed": _make_setup_feed(rng),
    }


def _maybe_inject_anomaly(rng, value, *anomalies):
    return rng.choice(anomalies) if rng.random() < 0.06 else value


def _make_setup_tables(rng):
    candidacies = [
        (
            coie,
            _maybe_inject_anomaly(rng, coie % 31, None, UNKNOWN_ID, 3),
            oie,
            rng.choice([False, False, False, True, None]),
            _maybe_inject_anomaly(rng, date(2025, 1, 2), None),
            rng.choice([1, 1, 2, 2, 3, 4, 5, None, UNKNOWN_ID]),
            rng.choice(["printed"] * 6 + ["write-in", "Printed", "", None]),
        )
        for oie, slate in [*_SLATES.items(), (None, [50]), (UNKNOWN_ID, [51, 52])]
        for coie in slate
    ]
    return {
        "election": [
            (1, date(2025, 3, 1), date(2025, 3, 9), date(2025, 3, 11), True),
            (2, None, date(2024, 3, 9), date(2024, 3, 11), True),
            (3, date(2025, 3, 1), None, date(2025, 10, 30), False),
            (4, None, None, None, None),
            (5, None, None, date(2025, 10, 31), False),
        ],
        "jurisdiction": [
            (
                1,
                "state",
                "State 1",
                'with "quotes"\nand a break',
                " Clerk ",
                None,
                "",
                "1" * 81,
            ),
            (2, "city", "Twin"),
            (3, "county", "Twin"),
            (4, "city", None),
        ],
        "office": [
            (1, "Governor", None, None, 1, 1),
            (2, "Council", 3, 2, None, 3),
            (3, None, None, 4, 1, None),
            (4, "o" * 81, 2, None, None, 1),
            (5, "Nowhere"),
            (6, "Mayor", None, 2, None, 1),
        ],
        "office_in_election": [
            (
                oie,
                [None, 1, 2, 3, 4, 5, 6][oie % 7],
                election_id,
                [1, 3, 20, 2, None, 0][oie % 6],
            )
            for oie, (_, election_id) in _CONTESTS.items()
        ]
        + [(14, 6, 1, 1), (15, UNKNOWN_ID, 5, 1)],
        "party": [
            (1, "P1", "A"),
            (2, "P2", "a"),
            (3, None, "C"),
            (4, "", "C"),
            (5, "", "e" * 21),
        ],
        "candidate": [(n, f"Person {n}") for n in range(28)]
        + [
            (28, None),
            (29, "\U0001f5f3" * 200, None, None, b"\x00"),
            (30, "n" * 200 + " "),
        ],
        "candidate_oie": candidacies,
    }


def _make_marks(rng, contests):
    marks = []
    for oie in contests:
        slate = _SLATES[oie]
        ranking = sorted(slate, key=lambda coie: rng.random() * (3 + coie % 100))
        for rank, coie in enumerate(ranking[: rng.randint(0, len(slate))], start=1):
            rank = _maybe_inject_anomaly(
                rng, rank, rank - 1, rank + 1, rank + 1, None, -1, 12, 2**31 - 1
            )
            coie = _maybe_inject_anomaly(
                rng, coie, None, UNKNOWN_ID, 50, 51, 52, slate[0]
            )
            marks += [(rank, coie)] * _maybe_inject_anomaly(rng, 1, 1, 1, 2, 3)
    return marks


def _make_timestamp(rng):
    """Return a timestamp, usually near the DST gap on 9 March 2025 in the test time zone."""
    timestamp = datetime(2025, 2, 27) + timedelta(
        hours=rng.randrange(340), microseconds=120
    )
    return _maybe_inject_anomaly(
        rng, timestamp, None, datetime(2025, 3, 9, 2, 30), datetime(1500, 1, 1)
    )


def _make_recorded_tables(rng):
    ballots, marks = [], []
    for ballot_id in range(-20, 1_000, 2):
        ballots.append(
            (
                ballot_id,
                _maybe_inject_anomaly(rng, rng.randrange(400), None),
                rng.choice(PRECINCTS),
            )
        )
        contests = rng.choice(
            [[1, 2, 3, 4]] * 6 + [[1, 5], [8, 9], [8, 9], [10, 11, 12]]
        )
        for mark in _make_marks(rng, contests):
            marks.append(
                (
                    _maybe_inject_anomaly(
                        rng, ballot_id, None, ballot_id + 1, ballot_id
                    ),
                    *mark,
                )
            )
    # A run of duplicate scans of one ballot, interrupted by a blank ballot.
    for ballot_id in range(2**40, 2**40 + 40):
        ballots.append((ballot_id, 7, "Mail"))
        if ballot_id != 2**40 + 30:
            marks += [(ballot_id, 1, 103), (ballot_id, 2, 101)]
    # A vote share above 1000%, and a contest with no first-preference marks.
    marks += [(0, 1, 700), *((n, 2, 701) for n in range(2, 30, 2)), (0, 2, 1300)]
    marks.append((_LATE_ARRIVING_BALLOT_ID, 1, 800))
    rng.shuffle(marks)
    return {
        "ballot": [(*ballot, _make_timestamp(rng)) for ballot in ballots],
        "ballot_pref": [(3 * n, *mark) for n, mark in enumerate(marks)],
    }


def _make_stored_rounds(rng):
    labels = [
        *map(str, range(12)),
        "0",
        "0",
        "1",
        "01",
        " 1",
        "1\n",
        "9" * 10,
        "f" * 21,
        None,
    ]
    shares = [Decimal("39.80099"), Decimal("-0.00190"), Decimal("999.99999"), None]
    candidacies = [
        *_SLATES[1],
        *_SLATES[5],
        *_SLATES[8],
        1300,
        50,
        51,
        None,
        UNKNOWN_ID,
    ]
    return [
        (
            n,
            rng.choice(candidacies),
            rng.choice(labels),
            _maybe_inject_anomaly(rng, n % 9, None),
            share,
        )
        for n, share in enumerate(shares * 60)
    ]


def _make_incoming_ballots(rng):
    loads = [(1, 3, 40, 7)] * 8 + [(None, 3, 5, 2), (2, 3, 500, 1_000), (2, 3, 500, 1)]
    loads += [(3, 3, None, 5), (4, 3, 9, 0), (5, 1, 9, 5), (6, 4, 9, 5), (7, 5, 9, 5)]
    loads += [(8, None, 9, 5), (9, UNKNOWN_ID, -1, None)]
    rows = [
        (_LATE_ARRIVING_BALLOT_ID, 3, None, None, None, [(2, 801), (3, 802)], 1, 40, 7)
    ]
    for ballot_id in range(980, 1_200):
        load_id, election_id, num_votes, commit_every = rng.choice(loads)
        marks = _maybe_inject_anomaly(
            rng,
            _make_marks(rng, [8, 9]),
            None,
            [],
            [(1, 100)],
            [None],
            [(None, None)] * 2,
        )
        header = (
            _maybe_inject_anomaly(rng, rng.randrange(300), None),
            rng.choice(PRECINCTS),
            _make_timestamp(rng),
        )
        load_fields = (load_id, num_votes, commit_every, _make_timestamp(rng))
        rows += [
            (ballot_id, election_id, *header, marks, *load_fields)
        ] * _maybe_inject_anomaly(rng, 1, 2, 9)
    rng.shuffle(rows)
    return rows


def _make_setup_feed(rng):
    defaults = {"eliminated_tf": False, "filed_date": "07 mAR 2025"}
    records = [
        (
            "candidate_oie",
            {**defaults, "oie_id": 16, "candidate_id": 31, "party_id": 6},
        ),
        (
            "candidate_oie",
            {**defaults, "oie_id": 16, "candidate_id": 31, "candidate_type": None},
        ),
        ("candidate_oie", {**defaults, "oie_id": 99}),
        ("candidate_oie", {**defaults, "candidate_type": "Write-in"}),
        ("candidate_oie", defaults),
        ("candidate_oie", defaults),
        ("office_in_election", {"office_id": 7, "election_id": 6}),
        ("office_in_election", {"office_id": 1, "election_id": 1, "quantity": None}),
        ("office_in_election", {"election_id": 1, "quantity": 2**31}),
        ("office_in_election", {"election_id": 1.0}),
        ("office_in_election", {"election_id": 2**63}),
        ("office_in_election", {"election_id": "1"}),
        ("office", {"office_name": "Auditor", "state_id": 1, "id": "ignored"}),
        ("office", {"county_id": 2}),
        ("office", {}),
        ("election", {"poll_date": "29 Feb 2028", "ballotingclosed": False}),
        ("election", {"poll_date": "29 Feb 2027", "ballotingclosed": False}),
        ("election", {"poll_date": "7 Mar 2025", "ballotingclosed": False}),
        ("election", {"ballotingclosed": "false"}),
        ("election", {"BallotingClosed": True}),
        ("party", {"party_name": None, "party_ballot_label": "F"}),
        ("party", {"party_name": "Six", "party_ballot_label": "F"}),
        ("party", {"party_name": "Again", "party_ballot_label": "A"}),
        ("party", {"party_name": 6, "party_ballot_label": "G"}),
        (
            "candidate",
            {"candidate_name": ' "New"\n', "candidate_photo": [1], "extra": {}},
        ),
        ("Party", {}),
        (None, {}),
    ]
    lines = [(table, json.dumps(record)) for table, record in records]
    lines += [
        ("party", text)
        for text in (None, "", "[]", "null", '{"party_name": "Cu', "{} {}")
    ]
    numbered_lines = [(line_number, *line) for line_number, line in enumerate(lines)]
    return rng.sample(numbered_lines + numbered_lines[:3], len(numbered_lines) + 3)
