"""Producing the recorded tables from live lookups.

The jobs read recorded DNS answers and home-page responses so that every
run can be replayed.  These functions produce those records: a
caller-supplied resolver or fetcher (any Python callable, e.g. wrapping a
DNS or HTTP client) runs inside Spark tasks, spread over ``partitions``
tasks, each holding an equal share of a global rate budget.  A failed call
becomes a failure row, never a failed job.

Spark may retry tasks, and calls have side effects and change over time:
write the result to storage once (``df.write...``) and read it back, rather
than reusing the lazy frame.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame

ANSWER_COLUMNS = ["qname", "rtype", "pos", "rdata", "status", "resolved_at"]
ANSWER_SCHEMA = ("qname string, rtype string, pos int, rdata string, status string, "
                 "resolved_at timestamp_ntz")
RESPONSE_COLUMNS = ["fetch_id", "domain", "url", "status_code", "body", "error_kind",
                    "error_message", "fetched_at"]
RESPONSE_SCHEMA = ("fetch_id long, domain string, url string, status_code int, body string, "
                   "error_kind string, error_message string, fetched_at timestamp_ntz")


class _Pacer:
    """Spaces calls to at most ``per_second`` within one task."""

    def __init__(self, per_second: float):
        self.interval = 1.0 / per_second if per_second > 0 else 0.0
        self.next_at = time.monotonic()

    def wait(self) -> None:
        delay = self.next_at - time.monotonic()
        if delay > 0:
            time.sleep(delay)
        self.next_at = max(self.next_at, time.monotonic()) + self.interval


# Tasks that fetch at once; a fetch id has room for this many.
MAX_FETCH_TASKS = 4096


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def resolve_live(questions: DataFrame, resolver: Callable[[str, str], Iterable[str] | None],
                 queries_per_second: float, partitions: int) -> DataFrame:
    """Answer rows for the distinct ``(qname, rtype)`` questions.

    ``resolver(qname, rtype)`` returns the records' text in answer order, or
    None / raises when the lookup fails (which gives one 'error' row)."""
    budget = queries_per_second / max(partitions, 1)

    def run(batches):
        pacer = _Pacer(budget)
        for pdf in batches:
            rows = []
            for q, t in zip(pdf["qname"], pdf["rtype"]):
                pacer.wait()
                stamp = _now()
                try:
                    records = list(resolver(q, t) or [])
                except Exception:
                    records = []
                if records:
                    rows += [(q, t, i, r, "ok", stamp) for i, r in enumerate(records)]
                else:
                    rows.append((q, t, None, None, "error", stamp))
            yield pd.DataFrame(rows, columns=ANSWER_COLUMNS).astype({"pos": "Int32"})

    return (questions.select("qname", "rtype").distinct()
            .repartition(partitions).mapInPandas(run, ANSWER_SCHEMA))


def fetch_live(domains: DataFrame, fetcher: Callable[[str], tuple[str, int, str]],
               requests_per_second: float, partitions: int) -> DataFrame:
    """Response rows for the distinct domains.  ``fetcher(domain)`` returns
    ``(final_url, status_code, body)``; an exception becomes an error row
    whose kind is the exception's ``kind`` attribute when it has one (e.g.
    'connect', 'connect_timeout', 'request', 'http_status'), else 'other'.
    A fetch id is made of the microsecond of the fetch and its task, so ids stay
    unique across runs."""
    if partitions > MAX_FETCH_TASKS:
        raise ValueError(f"at most {MAX_FETCH_TASKS} partitions")
    budget = requests_per_second / max(partitions, 1)

    def run(batches):
        pacer = _Pacer(budget)
        from pyspark import TaskContext
        task, last = TaskContext.get().partitionId(), 0
        for pdf in batches:
            rows = []
            for d in pdf["domain"]:
                pacer.wait()
                stamp = _now()
                last = max(last + 1, time.time_ns() // 1000)
                seq = last * MAX_FETCH_TASKS + task
                try:
                    url, code, body = fetcher(d)
                    rows.append((seq, d, url, code, body, None, None, stamp))
                except Exception as e:
                    kind = getattr(e, "kind", "other")
                    rows.append((seq, d, f"https://{d}", None, None, kind, str(e), stamp))
            yield pd.DataFrame(rows, columns=RESPONSE_COLUMNS).astype({"status_code": "Int32"})

    return (domains.select("domain").distinct()
            .repartition(partitions).mapInPandas(run, RESPONSE_SCHEMA))
