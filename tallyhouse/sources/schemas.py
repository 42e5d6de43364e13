"""Election table schemas: columns, types, defaults and integrity constraints.

Parquet does not enforce constraints, so `tallyhouse.operators.constraints` validates them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition.

    If `parent` is set, it is a foreign key to the id of a `parent` row matching `parent_filter`.
    """

    name: str
    type: str
    required: bool = False
    width: int | None = None
    default: str = "NULL"
    parent: str | None = None
    parent_filter: str = "true"


@dataclass(frozen=True)
class Check:
    """A row-level check constraint. It fails only if the condition is false; null passes."""

    name: str
    condition: str


@dataclass(frozen=True)
class Table:
    """A table definition. `unique` is a unique key; rows with a null in any key column are exempt.

    `is_large` is set for tables that grow with the number of voters.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    is_large: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in self.fields
        ]


def _jurisdiction_key(kind: str) -> Field:
    type_filter = f"jurisdiction_type = '{kind}'"
    return Field(
        f"{kind}_id", "bigint", parent="jurisdiction", parent_filter=type_filter
    )


_ID_FIELD = Field("id", "bigint")

JURISDICTION_TYPES = ("county", "city", "state")

JURISDICTION = Table(
    "jurisdiction",
    (
        _ID_FIELD,
        Field("jurisdiction_type", "string"),
        Field("jurisdiction_name", "string", width=80),
        Field("jurisdiction_description", "string", width=80),
        Field("contact_title", "string", width=80),
        Field("contact_name", "string", width=80),
        Field("contact_email", "string", width=200),
        Field("contact_phone", "string", width=80),
    ),
)

ELECTION = Table(
    "election",
    (
        _ID_FIELD,
        Field("earlyvotingbegin", "date"),
        Field("earlyvotingend", "date"),
        Field("poll_date", "date"),
        Field("ballotingclosed", "boolean", required=True),
    ),
)

PARTY = Table(
    "party",
    (
        _ID_FIELD,
        Field("party_name", "string", required=True, width=80),
        Field("party_ballot_label", "string", required=True, width=20),
    ),
    unique=("party_ballot_label",),
)

CANDIDATE = Table(
    "candidate",
    (
        _ID_FIELD,
        Field("candidate_name", "string", required=True, width=200),
        Field("candidate_email", "string", width=200),
        Field("candidate_phone", "string", width=80),
        Field("candidate_photo", "binary"),
    ),
)

OFFICE = Table(
    "office",
    (
        _ID_FIELD,
        Field("office_name", "string", width=80),
        *map(_jurisdiction_key, JURISDICTION_TYPES),
        Field("positions_num", "int"),
        Field("election_id", "bigint"),
    ),
    checks=(
        Check(
            "one_jurisdiction",
            "size(array_compact(array(county_id, city_id, state_id))) = 1",
        ),
    ),
)

OFFICE_IN_ELECTION = Table(
    "office_in_election",
    (
        _ID_FIELD,
        Field("office_id", "bigint", parent="office"),
        Field("election_id", "bigint", required=True, parent="election"),
        Field("quantity", "int", default="1"),
    ),
    unique=("election_id", "office_id"),
)

CANDIDATE_OIE = Table(
    "candidate_oie",
    (
        _ID_FIELD,
        Field("candidate_id", "bigint", parent="candidate"),
        Field("oie_id", "bigint", parent="office_in_election"),
        Field("eliminated_tf", "boolean", required=True),
        Field("filed_date", "date", required=True),
        Field("party_id", "bigint", parent="party"),
        Field("candidate_type", "string", width=20, default="'printed'"),
    ),
    unique=("oie_id", "candidate_id"),
    checks=(Check("candidate_type", "candidate_type IN ('printed', 'write-in')"),),
)

TABULATION_RESULT = Table(
    "tabulationresult",
    (
        _ID_FIELD,
        Field("candidate_oie_id", "bigint", parent="candidate_oie"),
        Field("voting_round", "string", width=20),
        Field("votesreceived", "bigint"),
        Field("pctvotesforoffice", "decimal(8,5)"),
    ),
)

BALLOT = Table(
    "ballot",
    (
        _ID_FIELD,
        Field("voter_id", "bigint"),
        Field("precinctinfo", "string"),
        Field("cast_timestamp", "timestamp_ntz"),
    ),
    is_large=True,
)

BALLOT_PREF = Table(
    "ballot_pref",
    (
        _ID_FIELD,
        Field("ballot_id", "bigint", parent="ballot"),
        Field("preference_num", "int"),
        Field("candidate_oie_id", "bigint", parent="candidate_oie"),
    ),
    unique=("ballot_id", "candidate_oie_id"),
    is_large=True,
)

INCOMING_BALLOT = Table(
    "incoming_ballot",
    (
        _ID_FIELD,
        Field("election_id", "bigint"),
        Field("voter_id", "bigint"),
        Field("precinctinfo", "string"),
        Field("cast_timestamp", "timestamp_ntz"),
        Field("marks", "array<struct<preference_num:int,candidate_oie_id:bigint>>"),
        Field("load_id", "bigint"),
        Field("num_votes", "int"),
        Field("commit_every", "int"),
        Field("sent_at", "timestamp_ntz"),
    ),
    is_large=True,
)

SETUP_FEED = Table(
    "setup_feed",
    (
        Field("line_no", "bigint"),
        Field("target_table", "string"),
        Field("payload", "string"),
    ),
)

# Recorded tables in dependency order: foreign keys only reference tables in earlier tiers.
DEPENDENCY_TIERS = (
    (JURISDICTION, ELECTION, PARTY, CANDIDATE, BALLOT),
    (OFFICE,),
    (OFFICE_IN_ELECTION,),
    (CANDIDATE_OIE,),
    (TABULATION_RESULT, BALLOT_PREF),
)
RECORDED_TABLES = tuple(table for tier in DEPENDENCY_TIERS for table in tier)
TABLES = {
    table.name: table for table in (*RECORDED_TABLES, INCOMING_BALLOT, SETUP_FEED)
}

# Ingestion logs for ballots and setup lines: receipts hold the accepted ids, and quarantines hold
# the full rejected rows. They are kept with the tables so that nothing is ingested twice.
INTAKE_RECEIPTS = "intake_receipt"
INTAKE_QUARANTINE = "intake_quarantine"
SETUP_RECEIPTS = "setup_receipt"
SETUP_QUARANTINE = "setup_quarantine"
LOG_TABLES = (INTAKE_RECEIPTS, INTAKE_QUARANTINE, SETUP_RECEIPTS, SETUP_QUARANTINE)
