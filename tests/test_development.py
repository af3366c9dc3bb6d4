"""Claims by cohort against adding up policy by policy, and by hand."""

import math
from collections import defaultdict

import pytest

from helpers import data_dir
from policyflow.operators.development import claim_growth, claims_development
from policyflow.plans import lineage
from policyflow.sources.tables import claim_amounts


def test_by_hand(spark):
    # Invented policies. The first two began with s/1, one of them left after it.
    rows = [("s/1", 1, "s/1", 1), ("s/1", 2, "s/1", 2), ("s/2", 1, "s/1", 1), ("s/2", 5, "s/2", 5), ("s/3", 1, "s/1", 1), ("s/3", 5, "s/2", 5), ("s/3", 9, "s/3", 9)]
    followed = spark.createDataFrame([(f"{a}/f", b, f"{c}/f", d) for a, b, c, d in rows], "source_file string, line_no long, policy_file string, policy_line long")
    paid = [("s/1", 1, 10.0), ("s/1", 2, 30.0), ("s/2", 1, math.nan), ("s/2", 5, 20.0), ("s/3", 1, 50.0), ("s/3", 5, 40.0), ("s/3", 9, 6.0)]
    claims = spark.createDataFrame([(f"{a}/f", b, x) for a, b, x in paid], "source_file string, line_no long, claim_amount double")
    got = {(r.cohort, r.step): (r.policy_count, r.total_claims, r.projected) for r in claims_development(followed, claims).collect()}
    # Step 1: (40 + 40) / (40 + 20); step 2: 80 / 40.
    assert got == {
        ("s/1", 0): (2, 40.0, False), ("s/1", 1): (2, 40.0, False), ("s/1", 2): (2, 80.0, False),
        ("s/2", 0): (1, 20.0, False), ("s/2", 1): (1, 40.0, False), ("s/2", 2): (1, 80.0, True),
        ("s/3", 0): (1, 6.0, False), ("s/3", 1): (1, pytest.approx(8.0), True), ("s/3", 2): (1, pytest.approx(16.0), True),
    }
    nothing = claims_development(followed, claims.limit(0)).collect()
    assert {(r.total_claims, r.projected) for r in nothing} == {(0.0, False), (None, True)}
    assert claims_development(followed.limit(0), claims).collect() == []


def test_matches_policy_by_policy(spark):
    path = data_dir("sf0.001")
    amounts = {(r.source_file, r.line_no): r.claim_amount for r in claim_amounts(spark, path).collect()}
    followed = lineage.policy_lineage(spark, path).collect()
    names = sorted({r.source_file.rsplit("/", 1)[0] for r in followed})
    policies = defaultdict(dict)
    for r in followed:
        day = names.index(r.source_file.rsplit("/", 1)[0])
        policies[r.policy_file, r.policy_line][day] = amounts.get((r.source_file, r.line_no))
    expected = defaultdict(float)
    for (file, _), known in policies.items():
        began, last = names.index(file.rsplit("/", 1)[0]), 0.0
        for day in range(began, len(names)):
            amount = known.get(day)
            last = last if amount is None or math.isnan(amount) else amount
            expected[names[began], day - began] += last
    got = {(r.cohort, r.step): r for r in lineage.claims_development(spark, path).collect()}
    assert {key for key, r in got.items() if not r.projected} == set(expected)
    assert all(got[key].total_claims == pytest.approx(total, abs=1e-6) for key, total in expected.items())
    assert len(got) == len({cohort for cohort, _ in expected}) * len(names)
    assert sum(r.policy_count for r in got.values() if r.step == 0) == len(policies)


def test_policies_go_by_number(spark):
    # Invented policies.
    rows = [(f"s/{day}/f", line, "s/1/f", line) for day in (1, 2) for line in range(3)]
    followed = spark.createDataFrame(rows, "source_file string, line_no long, policy_file string, policy_line long")
    claims = spark.createDataFrame([("s/1/f", 1, 5.0), ("s/2/f", 1, 8.0), ("other/f", 1, 9.0)], "source_file string, line_no long, claim_amount double")
    growth = claim_growth(followed, claims)
    plan = growth._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(policy_file" not in plan
    assert {(r.began, r.step, r.policies, r.growth) for r in growth.collect()} == {(0, 0, 3, 5.0), (0, 1, 0, 3.0)}
