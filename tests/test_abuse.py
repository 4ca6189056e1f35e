"""Names that imitate popular domains, against a comparison of all pairs."""

from __future__ import annotations

import random

from domainlens.plans.abuse import near_names


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_names_equal_all_pairs(spark):
    rng = random.Random(4)
    popular = ["example.com", "a.b", "x", "shop.co.uk", "aaaa.com", *("".join(rng.choices("ab.", k=rng.randint(1, 8))) for _ in range(40))]
    names = ["exmaple.com", "example.co", "exxample.comm", "", "long-" * 50, *popular[:4],
             *("".join(rng.choices("ab.", k=rng.randint(1, 9))) for _ in range(60))]
    got = near_names(spark.createDataFrame([(n,) for n in set(names)], "name string"),
                     spark.createDataFrame([(p,) for p in set(popular)], "popular string"))
    assert sorted(map(tuple, got.collect())) == sorted(
        (n, p, _edits(n, p)) for n in set(names) for p in set(popular) if _edits(n, p) in (1, 2))
    nothing = spark.createDataFrame([], "popular string")
    assert near_names(spark.createDataFrame([("a",)], "name string"), nothing).count() == 0


def test_near_names_of_usual_length_without_a_broadcast_of_their_forms(spark):
    rng = random.Random(5)
    popular = {"".join(rng.choices("abcde-", k=rng.randint(10, 24))) + rng.choice([".com", ".de", ".co.uk"]) for _ in range(60)}
    names = set()
    for text in sorted(popular) * 12:
        for _ in range(rng.randint(1, 3)):
            at, new = rng.randint(0, len(text)), rng.choice(["", "x", "a", "."])
            text = text[:at] + new + text[at + rng.randint(0, 1):]
        names.add(text)
    got = near_names(spark.createDataFrame([(n,) for n in names], "name string"),
                     spark.createDataFrame([(p,) for p in popular], "popular string"))
    assert sorted(map(tuple, got.collect())) == sorted((n, p, _edits(n, p)) for n in names for p in popular if _edits(n, p) in (1, 2))
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
