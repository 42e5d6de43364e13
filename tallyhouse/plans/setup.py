"""Election setup: loading the feed, listing the slate, issuing ballots and closing elections."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import constraints
from tallyhouse.operators.contests import (
    all_candidacies,
    all_elections,
    close,
    get_election_contests,
    filter_by_election,
    open_elections,
    filter_statewide_contests,
)
from tallyhouse.operators.frames import materialize, union_all
from tallyhouse.operators.numbering import (
    get_max_id,
    number_sorted_rows,
    sort_into_range_partitions,
)
from tallyhouse.operators.slate import shuffle_candidacies, voter_contests
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import SETUP_QUARANTINE, SETUP_RECEIPTS, Table
from tallyhouse.sources.setup_feed import FEED_TIERS, parse_lines, to_typed_rows
from tallyhouse.sources.store import Store, open_tables
from tallyhouse.sources.tables import ElectionData, Source


def parse_setup_records(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the setup feed into column values, with defaults applied.

    Previews `load_election_setup`, with one row per line and column. `omitted` distinguishes a
    missing key, which gets the default, from an explicit null. A line for an unknown table, or with
    a value that doesn't fit its column type, produces no rows.
    """
    parsed = parse_lines(open_tables(spark, source).setup_feed)
    return parsed.selectExpr("line_no", "target_table", "inline(cells)")


def load_election_setup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the setup feed to its target tables, and return each line's `status` and `new_id`.

    The status is 'unreadable', 'invalid' (violates a column or row constraint), 'orphan' (a foreign
    key matches no existing or newly loaded row), 'duplicate' (of an existing row or an earlier
    line), or 'loaded'. Rejected lines go to `setup_quarantine`. The load is incremental: a rerun
    processes only the lines added to the feed since the last run.
    """
    store = Store.for_job(spark, source, target)
    _load_feed(store)
    loaded = store.read(SETUP_RECEIPTS).selectExpr(
        "line_no", "target_table", "'loaded' AS status", "new_id"
    )
    rejected = store.read(SETUP_QUARANTINE).drop("payload")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def _load_feed(store: Store) -> None:
    data = store.tables()
    feed = data.setup_feed
    for log_table in (SETUP_RECEIPTS, SETUP_QUARANTINE):
        if log_table in data:
            feed = feed.join(data[log_table], "line_no", "left_anti")
    parsed = materialize(parse_lines(feed))
    status_dfs, new_rows = [], {}
    for tier in FEED_TIERS:
        results = run_concurrently(
            store.spark, partial(_load_table, data, parsed), tier
        )
        for table, (status_df, rows) in zip(tier, results):
            status_dfs.append(status_df)
            new_rows[table.name] = rows
            data = data.replace(
                **{table.name: data[table.name].unionByName(rows.drop("line_no"))}
            )

    loaded = union_all(
        rows.selectExpr("line_no", f"'{name}' AS target_table", "id AS new_id")
        for name, rows in new_rows.items()
    )
    rejected = (
        parsed.drop("cells")
        .join(union_all(status_dfs), "line_no", "left")
        .fillna({"status": "unreadable"})
        .where("status <> 'loaded'")
    )
    store.commit(
        append={**new_rows, SETUP_RECEIPTS: loaded, SETUP_QUARANTINE: rejected}
    )


def _load_table(
    data: ElectionData, parsed: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Validate a table's parsed lines; return their (line_no, status) and the new rows with ids."""
    check_rules = constraints.column_rules(table) + constraints.row_rules(table)
    status = f"""CASE
        WHEN {constraints.any_violation_expr(check_rules)} THEN 'invalid'
        WHEN {constraints.any_violation_expr(constraints.foreign_key_rules(table))} THEN 'orphan'
        ELSE 'loaded'
    END"""
    typed = to_typed_rows(parsed, table)
    lines = constraints.with_parent_status(typed, table, data).selectExpr(
        *typed.columns, f"{status} AS status"
    )
    if table.unique:
        lines = _mark_duplicates(lines, data[table.name], list(table.unique))
    lines = sort_into_range_partitions(lines, ["line_no"])
    next_id = get_max_id(data[table.name]) + 1
    rows = number_sorted_rows(
        lines.where("status = 'loaded'").drop("status"), "id", next_id
    ).rows
    return lines.select("line_no", "status"), rows


def _mark_duplicates(
    lines: DataFrame, existing: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Flag valid lines whose unique key matches an existing row or an earlier valid line."""
    first_occurrences = (
        lines.where("status = 'loaded'")
        .select(*key_columns, "line_no")
        .unionByName(existing.select(*key_columns), allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(F.expr("if(count(*) = count(line_no), min(line_no), NULL) AS owner"))
        .selectExpr("*", "true AS is_taken")
    )
    status = "if(status = 'loaded' AND is_taken AND NOT owner <=> line_no, 'duplicate', status)"
    marked = lines.join(first_occurrences, key_columns, "left").withColumn(
        "status", F.expr(status)
    )
    return marked.drop("owner", "is_taken")


def election_slate(
    spark: SparkSession, source: Source, election_id: int | None = None
) -> DataFrame:
    """List each election's candidacies, including write-ins and eliminated candidacies.

    One row per candidacy, with the names and party label to print, the size of its contest and the
    number of the election's contests that have a candidacy. `election_id` filters to one election.
    """
    data = open_tables(spark, source)
    contests = (
        get_election_contests(
            data, filter_by_election(all_elections(data), election_id)
        )
        .join(all_candidacies(data).groupBy("oie_id").count(), "oie_id")
        .selectExpr("*", "count(*) OVER (PARTITION BY election_id) AS n_contests")
    )
    offices = data.office.selectExpr("id AS office_id", "office_name")
    candidates = data.candidate.selectExpr("id AS candidate_id", "candidate_name")
    parties = data.party.selectExpr("id AS party_id", "party_ballot_label")
    return (
        all_candidacies(data)
        .join(contests, "oie_id")
        .join(offices, "office_id", "left")
        .join(candidates, "candidate_id", "left")
        .join(parties, "party_id", "left")
        .selectExpr(
            "election_id",
            "oie_id",
            "coie_id",
            "office_name",
            "candidate_name",
            "party_ballot_label",
            "candidate_type",
            "count AS n_in_contest",
            "n_contests",
        )
    )


def issue_ballots(spark: SparkSession, source: Source) -> DataFrame:
    """Generate a blank ballot line per voter and statewide candidacy in each open election.

    Voters are derived from incoming ballots. Their addresses are unknown, so local contests are
    excluded.
    """
    return _statewide_papers(open_tables(spark, source)).selectExpr(
        "election_id", "voter_id", "oie_id", "explode(candidacies) AS coie_id"
    )


def shuffle_ballot_lines(
    spark: SparkSession, source: Source, seed: int = 42
) -> DataFrame:
    """Return the lines of `issue_ballots` in a seeded random order to avoid ballot order bias.

    `line_no` starts at 1 for each voter and contest. It depends only on the seed and the ids, so
    a lost ballot can be reprinted.
    """
    return (
        shuffle_candidacies(_statewide_papers(open_tables(spark, source)), seed)
        .selectExpr("*", "posexplode(candidacies) AS (position, coie_id)")
        .selectExpr(
            "election_id", "voter_id", "oie_id", "coie_id", "position + 1 AS line_no"
        )
    )


def voter_roll(data: ElectionData) -> DataFrame:
    """Return the distinct (election_id, voter_id) pairs on incoming ballots of open elections."""
    return (
        data.incoming_ballot.where("voter_id IS NOT NULL")
        .join(open_elections(data), "election_id", "left_semi")
        .select("election_id", "voter_id")
        .distinct()
    )


def _statewide_papers(data: ElectionData) -> DataFrame:
    contests = filter_statewide_contests(
        data, get_election_contests(data, open_elections(data))
    )
    return voter_contests(data, voter_roll(data), contests)


def close_elections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = date(2025, 10, 31),
) -> DataFrame:
    """Close elections with a poll date before `as_of`, stopping intake and allowing tabulation.

    Never reopens an election. Returns the election table, with `changed` set for those closed by
    this run.
    """
    store = Store.for_job(spark, source, target)
    before = store.read("election")
    to_close = before.where(F.col("poll_date") < as_of).selectExpr("id AS election_id")
    after = store.commit(replace={"election": close(before, to_close)}).election
    return after.join(
        before.selectExpr("id", "ballotingclosed AS was_closed"), "id"
    ).selectExpr(
        *after.columns, "ballotingclosed IS TRUE AND was_closed IS NOT TRUE AS changed"
    )


def close_election(
    spark: SparkSession, source: str, target: str | None = None, *, election_id: int
) -> DataFrame:
    """Close one election regardless of its dates, and return the election table."""
    store = Store.for_job(spark, source, target)
    election = store.read("election")
    to_close = election.where(f"id = {election_id:d}").selectExpr("id AS election_id")
    if to_close.isEmpty():
        raise ValueError(f"There is no election {election_id}.")
    return store.commit(replace={"election": close(election, to_close)}).election
