"""A synthetic electorate with known patterns for the models to detect, plus some anomalous rows.

Each precinct favors one of five parties. Most voters rank the next party second. Every third
precinct has a high ballot error rate, and the first party's voters tend to vote early.
"""

import random
from datetime import timedelta

from tests.support.elections import NOON, make_election, parse_marks

PARTIES = "ABCDE"
N_CONTESTS = 9
N_PRECINCTS = 15


def make_synthetic_tables():
    rng = random.Random(0)
    tables = make_election(*[f"0x{PARTIES}"] * N_CONTESTS)
    tables["party"] = [(party,) for party in range(len(PARTIES))]
    tables["candidate_oie"] = [(*row, row[0] % 100) for row in tables["candidate_oie"]]
    marks = [
        (None, 1, 100),
        (None, 2, 101),
        (5, None, 104),
        (10, 1, None),
        (15, 1, 9_999),
    ]
    for ballot_id in range(-50, 5_000):
        precinct = rng.randrange(N_PRECINCTS)
        party = (precinct if rng.random() < 0.5 else rng.randrange(5)) % 5
        cast_at = NOON - timedelta(days=rng.random() < (0.85 if party == 0 else 0.35))
        header = (ballot_id, None, f"Precinct {precinct}", cast_at)
        anomalous_headers = [[], [header[:3]], [(ballot_id, None, None, cast_at)]]
        tables["ballot"] += rng.choice([[header]] * 97 + anomalous_headers)
        for oie_id in rng.sample(range(1, N_CONTESTS + 1), 3):
            spec = PARTIES[party] + PARTIES[(party + rng.choice([1, 1, 1, 2, 3])) % 5]
            if rng.random() < (0.05 if precinct % 3 == 0 else 0.005):
                spec = rng.choice([f"-{spec}", f"({spec})", spec + spec[0]])
            marks += [(ballot_id, *mark) for mark in parse_marks(oie_id, spec)]
    tables["ballot_pref"] = [(mark_id, *mark) for mark_id, mark in enumerate(marks)]
    return tables
