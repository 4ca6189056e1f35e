"""Schedules: waiting times, resuming after a stop, and slots that keep addresses apart."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from domainlens.plans import schedules


def answers(spark, rows):
    """Made-up lookups: name, day of November, status."""
    return spark.createDataFrame([(n, "A", 0, "x", s, f"2026-11-{d:02} 00:00:00") for n, d, s in rows],
                                 "qname string, rtype string, pos int, rdata string, status string, at string").select(
        "qname", "rtype", "pos", "rdata", "status", F.col("at").cast("timestamp_ntz").alias("resolved_at"))


def test_waiting_times(spark):
    rows = [("fresh", 20, "ok"), ("stale", 1, "ok"), ("once", 29, "error"), ("thrice", 1, "ok"), ("thrice", 2, "error"), ("thrice", 3, "error"),
            ("thrice", 26, "error"), ("waits", 28, "error"), ("waits", 27, "error"), ("waits", 29, "error"), ("healed", 5, "error"), ("healed", 29, "ok"),
            ("mixed", 1, "error"), ("mixed", 1, "ok")]
    got = schedules.due_questions(answers(spark, rows + rows[:1]), "2026-12-01 00:00:00").collect()
    assert {r["qname"]: (r["failures"], str(r["due_at"])[:10]) for r in got} == {
        "stale": (0, "2026-12-01"), "once": (1, "2026-11-30"), "thrice": (3, "2026-11-30"), "mixed": (0, "2026-12-01")}


def test_a_stopped_schedule_goes_on(spark, sf001, scratch):
    schedule = schedules.dns_lookup_schedule(spark, sf001, batch_size=700, root=scratch)
    sizes = [r["count"] for r in schedule.groupBy("batch").count().orderBy("batch").collect()]
    assert len(sizes) > 2 and set(sizes[:-1]) == {700} and sizes[-1] <= 700
    asked, calls = Counter(), []

    def resolve(questions):
        """Answers half of the questions; the second call breaks off."""
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        asked.update(map(tuple, questions.collect()))
        return questions.where(F.xxhash64("qname") % 2 == 0).selectExpr(
            "qname", "rtype", "0 pos", "'r' rdata", "'ok' status", "timestamp_ntz'2026-12-01 01:00:00' resolved_at")

    with pytest.raises(RuntimeError):
        schedules.work_off(spark, scratch, resolve)
    left = schedules.dns_lookup_schedule(spark, sf001, batch_size=700, root=scratch)
    assert left.count() == sum(sizes) - 700
    recorded = schedules.work_off(spark, scratch, resolve)
    assert len(asked) == sum(sizes) and set(asked.values()) == {1}
    assert recorded.count() == sum(sizes) and schedules.open_questions(spark, scratch).count() == 0


@pytest.mark.parametrize("counts, capacity, slots", [([9, 1, 1], 4, 9), ([3, 3, 3, 3], 2, 6), ([1] * 11, 5, 3), ([], 5, 0)])
def test_slots_keep_addresses_apart(spark, counts, capacity, slots):
    rows = [(f"d{a}-{k}", f"10.0.0.{a}") for a, n in enumerate(counts) for k in range(n)]
    got = schedules.fetch_slots(spark.createDataFrame(rows, "domain string, address string"), capacity).collect()
    assert {r["slot"] for r in got} == set(range(slots)) and len(got) == len(rows)
    assert max(Counter(r["slot"] for r in got).values(), default=0) <= capacity
    assert max(Counter((r["slot"], r["address"]) for r in got).values(), default=1) == 1


def test_fetch_schedule_of_the_stored_tables(spark, sf001):
    rows = schedules.page_fetch_schedule(spark, sf001).collect()
    by_address, by_slot = Counter(r["address"] for r in rows), Counter(r["slot"] for r in rows)
    assert len(by_slot) == max(-(-len(rows) // 50), max(by_address.values())) == max(by_slot) + 1
    assert max(by_slot.values()) <= 50 and len({(r["address"], r["slot"]) for r in rows}) == len(rows) == len({r["domain"] for r in rows})
