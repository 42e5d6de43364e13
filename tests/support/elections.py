"""Build small synthetic elections from a compact ballot notation."""

import random
import re
from collections import defaultdict
from datetime import date, datetime
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import TABLES

POLL_DAY = date(2025, 6, 10)
NOON = datetime(2025, 6, 10, 12)

_MARKS = pa.list_(
    pa.struct({"preference_num": pa.int32(), "candidate_oie_id": pa.int64()})
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,5)": pa.decimal128(8, 5),
    "array<struct<preference_num:int,candidate_oie_id:bigint>>": _MARKS,
}


def write_rows(path, table, rows):
    """Write tuples to Parquet using the table's schema, padding short tuples with nulls."""
    schema = pa.schema(
        {field.name: _ARROW_TYPES[field.type] for field in TABLES[table].fields}
    )
    records = [dict(zip_longest(schema.names, row)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(path, tables):
    for name in TABLES:
        write_rows(f"{path}/{name}.parquet", name, tables.get(name, []))
    return str(path)


def read_tables(path):
    return {
        name: [
            tuple(row.values())
            for row in pq.read_table(f"{path}/{name}.parquet").to_pylist()
        ]
        for name in TABLES
    }


def get_candidacy_letters(n_candidacies):
    """Return labels for up to 100 candidacies: A to Z, followed by extended Latin letters."""
    return [chr(ord("A") + n if n < 26 else 0x100 + n) for n in range(n_candidacies)]


def to_candidacy_id(oie_id, letter):
    return 100 * oie_id + get_candidacy_letters(100).index(letter)


def to_candidacy_letter(coie_id):
    return get_candidacy_letters(100)[coie_id % 100]


def parse_marks(oie_id, ballot_spec):
    """Parse ballot notation into (rank, coie_id) pairs.

    For example, 'A-(BC)' ranks A first, skips rank 2, and gives rank 3 to both B and C.
    """
    ranks = re.findall(r"\(\w+\)|.", ballot_spec)
    return [
        (rank, to_candidacy_id(oie_id, letter))
        for rank, letters in enumerate(ranks, start=1)
        for letter in letters.strip("()-")
    ]


def make_election(*contest_specs, seats=1, closed=True):
    """Build the tables for election 1, with one contest per spec, numbered from 1.

    Each spec lists a contest's ballots: '3xAB 2xC' describes five. Every letter in a spec becomes
    a candidacy, so '0xD' adds one with no marks.
    """
    tables = defaultdict(list)
    tables["jurisdiction"].append((1, "state", "State 1"))
    tables["election"].append((1, date(2025, 6, 1), date(2025, 6, 8), POLL_DAY, closed))
    for oie_id, contest_spec in enumerate(contest_specs, start=1):
        tables["office"].append((oie_id, f"Office {oie_id}", None, None, 1, seats))
        tables["office_in_election"].append((oie_id, oie_id, 1, seats))
        for letter in sorted(set(re.findall("[A-Z\u0100-\u0170]", contest_spec))):
            coie_id = to_candidacy_id(oie_id, letter)
            tables["candidate"].append((coie_id, letter))
            tables["candidate_oie"].append(
                (coie_id, coie_id, oie_id, False, date(2025, 1, 2))
            )
        for n_copies, ballot_spec in re.findall(r"(\d+)x(\S+)", contest_spec):
            for _ in range(int(n_copies)):
                ballot_id = len(tables["ballot"]) + 1
                tables["ballot"].append((ballot_id, ballot_id, "Precinct 1", NOON))
                for mark in parse_marks(oie_id, ballot_spec):
                    tables["ballot_pref"].append(
                        (len(tables["ballot_pref"]) + 1, ballot_id, *mark)
                    )
    return tables


def make_random_contests(n_contests, letters, max_copies):
    """Build an election of small contests with frequent ties and about 10% irregular rankings."""
    rng = random.Random(n_contests)

    def make_spec():
        irregular = rng.choice([f"-{rng.choice(letters)}", "A(BC)", "(AB)C", "CBC"])
        valid = "".join(rng.sample(letters, rng.randint(1, len(letters))))
        return (
            f"1x{irregular}"
            if rng.random() < 0.1
            else f"{rng.randint(1, max_copies)}x{valid}"
        )

    return make_election(
        *(" ".join(make_spec() for _ in letters * 2) for _ in range(n_contests))
    )


def make_incoming_ballot(ballot_id, ballot_spec, voter_id=None, commit_every=2):
    """Build an incoming ballot for contest 1 of election 1, in a load declaring three ballots."""
    load_fields = (1, 3, commit_every, NOON)
    return (
        ballot_id,
        1,
        voter_id,
        "Precinct 1",
        NOON,
        parse_marks(1, ballot_spec),
        *load_fields,
    )
