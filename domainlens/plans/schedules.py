"""What to ask next, and when: DNS questions and home pages that are due again.

A schedule is stored before it is worked off, batch by batch.  The answers of a
finished batch are one delivery in a log, which is also the record that it is
finished: after a stop the next run goes on with the first batch that has none.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.functions.text import first_item
from domainlens.operators import dns
from domainlens.operators.joins import hot_key_join
from domainlens.session import job_dir, materialize, path_exists, read_table
from domainlens.sources.deliveries import DELIVERY, DeliveryLog
from domainlens.sources.sinks import number_rows

LOG = logging.getLogger(__name__)
RUN_TIME = "2026-12-01 00:00:00"
# An answer is stale after so many days; no wait after failures is longer.
STALE_DAYS = 30
ANSWERS = "qname string, rtype string, pos int, rdata string, status string, resolved_at timestamp_ntz"


def _moment(value: _dt.datetime | str):
    return F.lit(str(value)).cast("timestamp_ntz")


def _all_answers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dns_answers").unionByName(read_table(spark, base, "dns_rechecks"))


def due_questions(answers: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """The recorded questions that are due at ``as_of``: ``qname``, ``rtype``,
    ``failures`` (lookups since the last successful one), ``last_tried`` and
    ``due_at``.

    An answered question is due after ``STALE_DAYS``, a failed one after 1, 2, 4, ...
    days.  Lookups are combined before they move, and a question that was looked
    up very often is split off the join that counts its failures."""
    as_of = _moment(as_of)
    lookups = materialize(
        answers.where(F.col("resolved_at") <= as_of).groupBy(F.struct("qname", "rtype").alias("question"), "resolved_at")
        .agg(F.bool_or(F.col("status") == "ok").alias("ok")))
    last = materialize(lookups.groupBy("question").agg(F.max("resolved_at").alias("last_tried"),
                                                       F.max(F.when(F.col("ok"), F.col("resolved_at"))).alias("last_ok")))
    failed = (hot_key_join(lookups.where(~F.col("ok")), last.select("question", "last_ok"), "question")
              .where(F.col("last_ok").isNull() | (F.col("resolved_at") > F.col("last_ok")))
              .groupBy("question").agg(F.count(F.lit(1)).alias("failures")))
    failures = F.coalesce("failures", F.lit(0).cast("long"))
    wait = F.when(failures == 0, STALE_DAYS).otherwise(F.least(F.lit(STALE_DAYS), F.pow(F.lit(2), F.least(failures, F.lit(20)) - 1)))
    return (last.join(failed, "question", "left")
            .select("question.qname", "question.rtype", failures.alias("failures"), F.col("last_tried").cast("timestamp_ntz").alias("last_tried"),
                    (F.col("last_tried") + F.make_dt_interval(wait.cast("int"))).cast("timestamp_ntz").alias("due_at"))
            .where(F.col("due_at") <= as_of))


def in_batches(questions: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch``: the longest due questions are batch 0, the next batch 1."""
    numbered, _ = number_rows(questions, ["due_at", "qname", "rtype"], "position")
    return numbered.withColumn("batch", F.floor(F.col("position") / batch_size).cast("long")).drop("position")


def open_questions(spark: SparkSession, root: str) -> DataFrame:
    """What the schedule stored at ``root`` still has to ask."""
    done = DeliveryLog(spark, os.path.join(root, "answers")).entries().select(F.col(DELIVERY).cast("long").alias("batch"))
    return spark.read.parquet(os.path.join(root, "schedule")).join(done, "batch", "left_anti").select(
        "qname", "rtype", "failures", "last_tried", "due_at", "batch")


def work_off(spark: SparkSession, root: str, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Resolve the open batches of the schedule at ``root`` one after another and
    return all answers recorded so far.

    ``resolve`` gets a batch's questions (qname, rtype) and returns their answer rows,
    for example with :func:`domainlens.sources.live.resolve_live`.  A question without
    any row counts as failed at the time of recording, so that no batch is lost."""
    log = DeliveryLog(spark, os.path.join(root, "answers"))
    questions = open_questions(spark, root)
    for batch in sorted(r[0] for r in questions.select("batch").distinct().collect()):  # one job each
        asked = questions.where(F.col("batch") == batch).select("qname", "rtype")
        answers = materialize(resolve(asked))
        silent = asked.join(answers, ["qname", "rtype"], "left_anti").select(
            "qname", "rtype", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("rdata"),
            F.lit("error").alias("status"), F.localtimestamp().alias("resolved_at"))
        log.append(answers.unionByName(silent).withColumn(DELIVERY, F.lit(batch)))
        LOG.info("resolved batch %d", batch)
    return log.read(ANSWERS).drop(DELIVERY)


def dns_lookup_schedule(spark: SparkSession, base: str, as_of: _dt.datetime | str = RUN_TIME, batch_size: int = 50_000,
                        root: str | None = None) -> DataFrame:
    """The questions due at ``as_of`` in batches.  The schedule is stored at
    ``root`` first; if one lies there already, its open questions are returned."""
    root = root or job_dir(spark, "lookup-schedule")
    path = os.path.join(root, "schedule")
    if not path_exists(spark, path):
        in_batches(due_questions(_all_answers(spark, base), as_of), batch_size).write.parquet(path)
    return open_questions(spark, root)


def fetch_slots(domains: DataFrame, capacity: int) -> DataFrame:
    """Add ``slot`` to rows of ``domain`` and ``address``: no slot has more than
    ``capacity`` rows or an address twice, and there are as few as can be.

    The rows are numbered in order of address and dealt to the slots in turn.  An
    address has no more rows than there are slots, so its rows, which follow each
    other, all fall into different ones.  Numbering splits a hot address over tasks."""
    numbered, total = number_rows(domains, ["address", "domain"], "position")
    most = domains.groupBy("address").count().agg(F.max("count")).first()[0] or 0
    slots = max(-(-total // capacity), most, 1)
    return numbered.withColumn("slot", F.col("position") % slots).drop("position")


def page_fetch_schedule(spark: SparkSession, base: str, as_of: _dt.datetime | str = RUN_TIME, max_age_days: int = 30,
                        capacity: int = 50) -> DataFrame:
    """A time slot for every resolved domain whose home page was not fetched in
    the ``max_age_days`` before ``as_of``; domains without an address have none."""
    addresses = dns.latest_lookups(_all_answers(spark, base).where("rtype = 'A'")).select(
        F.col("qname").alias("domain"), first_item("records").alias("address")).where("address is not null")
    fresh = (read_table(spark, base, "http_responses")
             .where(F.col("fetched_at") >= _moment(as_of) - F.make_dt_interval(F.lit(max_age_days))).select("domain"))
    due = (dns.resolved_domains(read_table(spark, base, "dns_answers")).join(addresses, "domain")
           .join(fresh, "domain", "left_anti"))
    return fetch_slots(materialize(due.select("domain", "address")), capacity)
