"""How the claims of policies that began together grow, and what is still to come."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions.paths import folder_of
from policyflow.operators.keys import MAX_BROADCAST_FILES, position, with_positions
from policyflow.operators.lineage import with_file_days
from policyflow.session import stage

DEVELOPMENT = "cohort string, step long, policy_count long, total_claims double, projected boolean"


def claim_growth(lineage: DataFrame, claims: DataFrame) -> DataFrame:
    """(began, step, policies, growth): for the policies that began with snapshot
    ``began``, how much their claims grew ``step`` snapshots later.

    An unknown amount leaves the last known one as it is, so only changes are
    added up, and policies that left stay in.
    """
    positioned, ranks = with_positions(lineage.select(*domain.ROW_KEY, "policy_file", "policy_line"))
    few = F.broadcast(ranks) if ranks.count() <= MAX_BROADCAST_FILES else ranks
    # Rows and policies go by numbers, which are faster to send and sort than file names.
    known = claims.where("claim_amount is not null and not isnan(claim_amount)").join(few, "source_file")
    known = known.select(position("_file_rank", "line_no").alias("_pos"), "claim_amount")
    first = few.select(F.col("source_file").alias("policy_file"), F.col("_file_rank").alias("_policy_rank"))
    rows = with_file_days(positioned, ranks).join(first, "policy_file").select("_pos", "day", position("_policy_rank", "policy_line").alias("policy"))
    # A policy has one row per snapshot at most.
    policy = Window.partitionBy("policy").orderBy("day")
    earlier = policy.rowsBetween(Window.unboundedPreceding, -1)
    grown = F.col("claim_amount") - F.coalesce(F.last("claim_amount", ignorenulls=True).over(earlier), F.lit(0.0))
    rows = rows.join(known, "_pos", "left").select("day", F.first("day").over(policy).alias("began"), grown.alias("grown"))
    return rows.groupBy("began", (F.col("day") - F.col("began")).alias("step")).agg(
        F.count_if(F.col("day") == F.col("began")).alias("policies"), F.coalesce(F.sum("grown"), F.lit(0.0)).alias("growth")
    )


def growth_factors(totals: dict[int, list[float]], snapshots: int) -> list[float | None]:
    """For each step, the total of all cohorts that have reached it over their total at
    the step before; None if that is 0."""
    factors: list[float | None] = [None]
    for step in range(1, snapshots):
        reached = [steps for steps in totals.values() if len(steps) > step]
        before = math.fsum(steps[step - 1] for steps in reached)
        factors.append(math.fsum(steps[step] for steps in reached) / before if before else None)
    return factors


def claims_development(lineage: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per cohort, the snapshot that its policies began with, and step: the
    number of snapshots since. Steps still to come are projected."""
    growth = stage(claim_growth(lineage, claims), "claim-growth")
    # Sums by day only: one row for each two snapshots at most.
    found = {(r.began, r.step): r for r in growth.collect()}
    names = [r.name for r in lineage.select(folder_of("source_file").alias("name")).distinct().orderBy("name").collect()]
    totals: dict[int, list[float]] = {}
    for began in sorted({began for began, _ in found}):
        steps = [found[began, step].growth if (began, step) in found else 0.0 for step in range(len(names) - began)]
        totals[began] = [math.fsum(steps[: i + 1]) for i in range(len(steps))]
    factors = growth_factors(totals, len(names))
    rows = []
    for began, known in totals.items():
        total: float | None = None
        for step in range(len(names)):
            projected = step >= len(known)
            if projected:
                total = None if total is None or factors[step] is None else total * factors[step]
            else:
                total = known[step]
            rows.append((names[began], step, found[began, 0].policies, total, projected))
    return lineage.sparkSession.createDataFrame(rows, DEVELOPMENT)
