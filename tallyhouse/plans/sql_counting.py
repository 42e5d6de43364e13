"""SQL interface for tabulation. These statements tabulate election 7 and read its report:

    SELECT * FROM count_rounds(7, contest => 12) WHERE voting_round = '0'
    INSERT INTO stored_count SELECT * FROM count_contests(7)
    SELECT * FROM vresultspivot WHERE election_id = 7

`count_rounds` and `count_contests` are SQL table functions. They tabulate the marks on every query
and persist nothing. Each row of `count_contests` holds all rounds of one contest. Once a row is
inserted into `stored_count`, the views `tabulationresult` and `candidate_oie` read that contest's
rounds and flags from it, so both update together. Everything runs in Spark SQL, without Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import compute_stored_share
from tallyhouse.operators import results
from tallyhouse.operators.claims import build_claims
from tallyhouse.operators.contests import (
    all_contests,
    closed_contests,
    closed_elections,
)
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.marks import counted_marks
from tallyhouse.operators.papers import build_countable_papers, build_profile
from tallyhouse.operators.runoff import compute_runoff_lazy
from tallyhouse.plans.counting import commit_count
from tallyhouse.plans.publishing import register_views
from tallyhouse.session import new_temp_path
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import ElectionData

_ROUNDS_TYPE = "array<array<struct<coie_id: bigint, votes: bigint>>>"
_COUNT_SCHEMA = (
    f"election_id bigint, oie_id bigint, total bigint, rounds {_ROUNDS_TYPE}"
)
_FUNCTION_PARAMETERS = "election bigint, contest bigint DEFAULT NULL"

# The second UNION branch never returns a row. It only raises an error for an invalid request.
COUNT_CONTESTS_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION count_contests({_FUNCTION_PARAMETERS})
    RETURNS TABLE ({_COUNT_SCHEMA})
    RETURN
    SELECT election_id, oie_id, total, rounds FROM closed_contest_count
    WHERE election_id = election AND (contest IS NULL OR oie_id = contest)
    UNION ALL
    SELECT refusal, refusal, refusal, if(refusal > 0, array(), NULL)
    FROM (
        SELECT bigint(raise_error(concat_ws(
            ' ', 'Election', election, 'contest ' || contest, 'is refused:', reason))) AS refusal
        FROM (
            SELECT CASE
                WHEN contests IS NULL THEN 'not_closed'
                WHEN NOT array_contains(contests, contest) THEN 'wrong_election'
            END AS reason
            FROM (SELECT max(contests) AS contests FROM countable WHERE election_id = election))
        WHERE reason IS NOT NULL)
    WHERE refusal > 0
"""

COUNT_ROUNDS_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION count_rounds({_FUNCTION_PARAMETERS})
    RETURNS TABLE (
        election_id bigint, oie_id bigint, coie_id bigint, voting_round string,
        votesreceived bigint, pctvotesforoffice decimal(8,5))
    RETURN
    SELECT election_id, oie_id, coie_id, string(round_no), votes, {compute_stored_share("votes", "total")}
    FROM count_contests(election, contest)
    LATERAL VIEW posexplode(rounds) AS round_no, tally
    LATERAL VIEW inline(tally) AS coie_id, votes
"""

# Spark rewrites the lateral call as a join, so the marks are scanned once for all elections.
STORE_CLOSED_ELECTIONS_SQL = """
    INSERT INTO stored_count
    SELECT counted.*
    FROM (SELECT id FROM election WHERE ballotingclosed) AS closed,
         LATERAL count_contests(closed.id) AS counted
"""

STORED_STATE_SQL = """
    SELECT contest.election_id, contest.id AS oie_id, office_name, candidacy.id AS coie_id,
           candidate_name, eliminated_tf, voting_round, votesreceived, pctvotesforoffice
    FROM office_in_election AS contest
    JOIN election ON election.id = contest.election_id AND ballotingclosed
    JOIN candidate_oie AS candidacy ON candidacy.oie_id = contest.id
    LEFT JOIN office ON office.id = contest.office_id
    LEFT JOIN candidate ON candidate.id = candidacy.candidate_id
    LEFT JOIN tabulationresult ON candidate_oie_id = candidacy.id
"""


class SqlInterface:
    """Expose a store to Spark SQL through `register_views` and the tabulation table functions.

    Rows inserted into `stored_count` are written to disk and visible in the views immediately.
    Other jobs on the store see them after `commit`, which also assigns ids to the new rows.

    Each contest's claims are tabulated in a single task. The number of claims is bounded in terms
    of candidacies, not ballots. For contests with well over 20 candidacies, use
    `tabulate_elections`, which distributes the claims across tasks.
    """

    def __init__(self, store: Store):
        self._store, self._spark = store, store.spark
        self._open()

    def commit(self) -> None:
        """Write all counts staged since the last commit to the store in a single commit."""
        staged = materialize(self._stored_counts())
        if not staged.isEmpty():
            commit_count(self._store, staged, staged.where("rounds IS NOT NULL"))
            self._open()

    def _open(self) -> None:
        data = self._store.tables()
        path = new_temp_path(self._spark, "stored-counts")
        self._spark.createDataFrame([], _COUNT_SCHEMA).limit(0).write.parquet(path)
        self._spark.read.schema(_COUNT_SCHEMA).parquet(path).createOrReplaceTempView(
            "stored_count"
        )
        staged = self._stored_counts()
        updated_tables = results.preview_count(
            data, staged, staged.where("rounds IS NOT NULL")
        )
        register_views(data.replace(**updated_tables))
        _closed_contest_counts(data).createOrReplaceTempView("closed_contest_count")
        _countable_contests_by_election(data).createOrReplaceTempView("countable")
        self._spark.sql(COUNT_CONTESTS_SQL)
        self._spark.sql(COUNT_ROUNDS_SQL)

    def _stored_counts(self) -> DataFrame:
        """Return the staged counts of closed contests, deduplicated by contest.

        The interface reads a fixed snapshot of the marks, so all counts of a contest are identical.
        """
        staged = (
            self._spark.table("stored_count")
            .drop("election_id")
            .dropDuplicates(["oie_id"])
        )
        return staged.join(closed_contests(self._store.tables()), "oie_id", "left_semi")


def _closed_contest_counts(data: ElectionData) -> DataFrame:
    """Build a lazy tabulation of all closed contests.

    Every step is keyed by `election_id`, so a filter on it is pushed down before marks are shuffled.
    """
    keys = ["election_id", "oie_id"]
    contests = closed_contests(data)
    marks = counted_marks(
        data, contests, loose_apart=True, may_sample=False, with_election=True
    )
    profile = build_profile(build_countable_papers(marks, "election_id"), "election_id")
    runoff = compute_runoff_lazy(build_claims(profile, keys), keys)
    return contests.select(keys).join(runoff, keys, "left")


def _countable_contests_by_election(data: ElectionData) -> DataFrame:
    contests = closed_elections(data).join(all_contests(data), "election_id", "left")
    return contests.groupBy("election_id").agg(
        F.expr("collect_list(oie_id) AS contests")
    )


def run_sql(
    spark: SparkSession, source: str, target: str | None = None, *, sql: Sequence[str]
) -> DataFrame:
    """Run SQL statements that may tabulate contests and store rounds; return the last result.

    Statements can use the views of `query_sql_views` and tabulate an election or a single contest:

        SELECT * FROM count_rounds(7, contest => 12)
        INSERT INTO stored_count SELECT * FROM count_contests(7)

    All inserts are written to the target in a single commit. If a statement fails, for example
    because the election isn't closed or the contest doesn't belong to it, nothing is committed.
    """
    interface = SqlInterface(Store.for_job(spark, source, target))
    *_, last_result = map(spark.sql, sql)
    interface.commit()
    return last_result


def count_from_sql(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Tabulate and store all closed elections in one SQL statement, then query the results.

    One row per candidacy and stored round, with its office, name and elimination flag. A candidacy
    with no stored rounds has a single row.
    """
    interface = SqlInterface(Store.for_job(spark, source, target))
    spark.sql(STORE_CLOSED_ELECTIONS_SQL)
    interface.commit()
    return spark.sql(STORED_STATE_SQL)
