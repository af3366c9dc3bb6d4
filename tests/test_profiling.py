"""Territory names, column dependencies, rate tables, premium curves and shared
profiles against plain versions of the same rules."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from helpers import data_dir
from policyflow.operators import rate_table
from policyflow.operators.premiums import pooled, premium_drift
from policyflow.operators.territories import canonical_names
from policyflow.plans import pricing
from policyflow.plans.daily import DailyRun
from policyflow.sources.tables import policy_rows


def one_edit(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def plain_canonical(counts):
    target = {a: min([a, *[b for b in counts if one_edit(a, b)]], key=lambda n: (-counts[n], n)) for a in counts}
    found = {}
    for name in counts:
        end = name
        while target[end] != end:
            end = target[end]
        found[name] = (counts[name], end)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd", None])
def test_canonical_names(spark, folder):
    if folder:
        rows = policy_rows(spark, data_dir(folder))
    else:  # invented names: chains, swaps, ties, one letter, none, long ones
        names = "metro metr0 metor mero mtero me metrro aa ab ba a b é è  xmetrro".split(" ") + ["x" * 300, "x" * 299 + "y"]
        rows = spark.createDataFrame([(n,) for i, n in enumerate(names) for _ in range(1 + i % 4 + 9 * (n == "metro"))], "region string")
    counts = Counter((r.region.strip(" ").lower()) for r in rows.where("region is not null").select("region").collect())
    got = {r.region_name: (r.rows, r.canonical_name) for r in canonical_names(rows).collect()}
    assert got == plain_canonical(counts)


def plain_dependencies(records, columns, percent):
    total, found = sum(records.values()), {}
    for size in range(len(columns)):
        for dependent in range(len(columns)):
            for chosen in combinations([i for i in range(len(columns)) if i != dependent], size):
                if any(d == dependent and set(smaller) < set(chosen) for d, smaller in found):
                    continue
                groups = defaultdict(Counter)
                for record, n in records.items():
                    groups[tuple(record[i] for i in chosen)][record[dependent]] += n
                left_out = total - sum(max(values.values()) for values in groups.values())
                if 100 * left_out <= percent * total:
                    found[dependent, chosen] = left_out
    return {(columns[d], ",".join(columns[i] for i in chosen), n) for (d, chosen), n in found.items()}


def plain_hidden(cells):
    """The hidden cells, from the number of rows of each."""
    hidden = {cell for cell, rows in cells.items() if rows < rate_table.MIN_ROWS}
    lines = defaultdict(list)
    for cell in cells:
        for i in range(4):
            lines[i, (*cell[:i], None, *cell[i + 1 :])].append(cell)
    while True:
        picked = set()
        for members in lines.values():
            shown = [cell for cell in members if cell not in hidden]
            if len(members) == len(shown) + 1 and shown:
                picked.add(min(shown, key=lambda cell: (cells[cell], [(v is not None, v or "") for v in cell])))
        if not picked:
            return hidden
        hidden |= picked


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rate_table(spark, folder):
    path = data_dir(folder)
    rows = DailyRun(spark, path).processed().select(*rate_table.DIMENSIONS, "charges").collect()
    sums = defaultdict(list)
    for row in rows:
        for mask in range(16):
            sums[tuple(v if mask >> i & 1 else None for i, v in enumerate(row[:4]))].append(row.charges)
    hidden = plain_hidden({cell: len(charges) for cell, charges in sums.items()})
    got = {tuple(r[:4]): r for r in pricing.rate_table_cube(spark, path).collect()}
    assert set(got) == set(sums)
    assert {cell for cell, r in got.items() if r.hidden} == hidden
    for cell, r in got.items():
        if r.hidden:
            assert r.policy_count is None and r.avg_charges is None
        else:
            assert r.policy_count == len(sums[cell])
            assert r.avg_charges == pytest.approx(math.fsum(sums[cell]) / len(sums[cell]))


def test_pooled_values_never_fall():
    assert pooled([(1, 5.0), (1, 3.0), (2, 8.0), (1, 1.0), (1, 9.0)]) == [3.4, 3.4, 3.4, 3.4, 9.0]
    assert pooled([(1, 1.0), (3, 6.0), (1, 7.0)]) == [1.0, 2.0, 7.0]
    assert pooled([]) == []
