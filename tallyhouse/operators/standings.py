"""Tally a contest for any set of continuing candidacies.

Candidacies are indexed by `place`, with the leader at 0. Sets are encoded as bitsets: arrays of
64-bit words with one bit per place, sized for the contest with the most candidacies.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.claims import remap_claim_ids, count_claim_votes
from tallyhouse.operators.frames import (
    broadcast_if_small,
    materialize,
    repartition_for_parallelism,
)


def rank_candidacies(counts: DataFrame, slates: DataFrame) -> DataFrame:
    """Return materialized (oie_id, total, field, n_finalists) rows. `field` lists IDs by place."""
    finishing_order = "flatten(transform(reverse(rounds), tally -> tally.coie_id))"
    return materialize(
        counts.join(slates, "oie_id").selectExpr(
            "oie_id",
            "total",
            f"array_union({finishing_order}, candidacies) AS field",
            "size(element_at(rounds, -1)) AS n_finalists",
        )
    )


def bitset_contains_expr(bitset: str, place: str) -> str:
    return f"getbit({bitset}[int({place} DIV 64)], {place} % 64) = 1"


class Standings:
    """Contest claims indexed by place, with SQL builders for bitsets of those places."""

    def __init__(self, claims: DataFrame, ranked_candidacies: DataFrame):
        self.fields = ranked_candidacies
        self._n_words = (
            (ranked_candidacies.selectExpr("max(size(field))").first()[0] or 1) + 63
        ) // 64
        id_to_place = "int(array_position(field, {}) - 1)".format
        # Add a zero-weight claim per candidacy so those without votes still appear in every tally.
        placeholder_claims = ranked_candidacies.selectExpr(
            "oie_id", "explode(field) AS coie_id", "array()", "array()", "0L"
        )
        self._keep(
            claims.select("oie_id", "coie_id", "ahead", "overvotes", "weight")
            .union(placeholder_claims)
            .join(broadcast_if_small(ranked_candidacies, "size(field)"), "oie_id")
            .selectExpr("*", "struct(ahead, overvotes, weight) AS by_id")
            .selectExpr(
                "oie_id",
                f"{id_to_place('coie_id')} AS place",
                f"{remap_claim_ids('by_id', id_to_place)} AS claim",
            )
        )

    def _keep(self, claims: DataFrame) -> None:
        blockers = f"{self.set_of('claim.ahead')} AS blockers"
        self.claims = materialize(
            claims.selectExpr("oie_id", "place", "claim", blockers)
        )
        claims_by_holder = self.claims.withColumnRenamed("place", "holder")
        self._lookup = broadcast_if_small(claims_by_holder, str(self._n_words))

    def within(self, cores: DataFrame) -> Standings:
        """Return a copy optimized for sets that contain the leader and only places below `n_core`.

        Claims ranked after the leader never count in these sets, and claims differing only in later
        places merge, so each omitted place roughly halves the claims. `cores` must be materialized.
        """
        pruned = copy(self)
        pruned._keep(
            self.claims.join(
                broadcast_if_small(cores.select("oie_id", "n_core")), "oie_id"
            )
            .where("place < n_core AND NOT array_contains(claim.ahead, 0)")
            .selectExpr(
                "*", "sort_array(filter(claim.ahead, p -> p < n_core)) AS ahead"
            )
            .groupBy("oie_id", "place", "ahead", "claim.overvotes")
            .agg(F.expr("sum(claim.weight) AS weight"))
            .selectExpr("oie_id", "place", "struct(ahead, overvotes, weight) AS claim")
        )
        return pruned

    def by_word(self, word_template: str) -> str:
        """Build a bitset from a per-word SQL template, where `{w}` is the word index."""
        return f"array({', '.join(word_template.format(w=w) for w in range(self._n_words))})"

    def set_of(self, places: str) -> str:
        mask = "if(p DIV 64 = {w}, shiftleft(1L, p % 64), 0L)"
        return self.by_word(f"aggregate({places}, 0L, (bits, p) -> bits | {mask})")

    def without(self, bitset: str, place: str) -> str:
        mask = f"if({place} DIV 64 = {{w}}, shiftleft(1L, {place} % 64), 0L)"
        return self.by_word(f"{bitset}[{{w}}] & ~{mask}")

    def tally(self, states: DataFrame) -> DataFrame:
        """Add `places` and `votes` arrays to distinct rows with `oie_id` and a `standing` bitset.

        The input is evaluated once, and shuffled only once if the claims can be broadcast.
        """
        unblocked_conditions = [
            f"(standing[{w}] & blockers[{w}]) = 0" for w in range(self._n_words)
        ]
        claim_votes = count_claim_votes(
            "claim", lambda place: bitset_contains_expr("standing", place)
        )
        return (
            repartition_for_parallelism(states, "oie_id", "standing")
            .join(self._lookup, "oie_id")
            .where(
                " AND ".join(
                    [*unblocked_conditions, bitset_contains_expr("standing", "holder")]
                )
            )
            .groupBy(*states.columns, "holder")
            .agg(
                F.expr(
                    f"sum(if(size(claim.overvotes) = 0, claim.weight, {claim_votes})) AS votes"
                )
            )
            .groupBy(states.columns)
            .agg(F.expr("sort_array(collect_list(struct(holder, votes))) AS tally"))
            .selectExpr(
                *states.columns, "tally.holder AS places", "tally.votes AS votes"
            )
        )
