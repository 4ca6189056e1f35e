"""DNS profile building blocks over recorded answers.

Input is an answers table ``(qname, rtype, pos, rdata, status, resolved_at)``
with one row per answer record, or one row per failed lookup.

1. :func:`latest_lookups` reduces it to one row per ``(qname, rtype)``: the
   lookup with the greatest ``resolved_at`` (identical rows once), its status
   and its records in answer order.  Two hash aggregations with map-side
   combining, so a name recorded millions of times (the PTR of a shared
   parking address) never lands in one task or one group.
2. :func:`domain_lookups` gathers, for every domain that was resolved (has
   an NS lookup), the latest lookups of the names the profile reads: the
   apex, ``www.``, ``mail.``, ``_dmarc.``, ``_dmarc.mail.`` and
   ``default._bimi.``.  One shuffle keyed by the owning domain; each group
   holds at most a few dozen small structs.
3. Column functions turn that bundle into the profile's text columns, and
   :func:`add_reverse_names` attaches PTR answers by address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlens.functions.ipv4 import ipv4_to_int
from domainlens.functions.names import exchanger_host, strip_trailing_dots
from domainlens.functions.text import first_item, join_or, last_item, strip_outer_quotes
from domainlens.operators.joins import hot_key_join

# Host prefixes under a domain whose lookups belong to that domain's profile.
OWNED_PREFIXES = ("www", "mail", "_dmarc", "_dmarc.mail", "default._bimi")
# Record types gathered per domain (PTR answers are keyed by address instead).
OWNED_RTYPES = ("NS", "A", "CNAME", "MX", "TXT")


def lookup_instances(answers: DataFrame) -> DataFrame:
    """One row per recorded lookup ``(qname, rtype, resolved_at)``: whether
    any of its rows is ok, and the set of its ok ``(pos, rdata)`` records
    (identical rows once).  A hash aggregation with map-side combining."""
    rec = F.struct(F.col("pos").isNull().alias("pos_null"), "pos",
                   F.col("rdata").isNull().alias("rdata_null"), "rdata")
    return (answers.groupBy("qname", "rtype", "resolved_at")
            .agg(F.bool_or(F.col("status") == "ok").alias("ok"),
                 F.collect_set(F.when(F.col("status") == "ok", rec)).alias("recs")))


def latest_of_instances(instances: DataFrame) -> DataFrame:
    """Reduce lookup instances to the newest one per ``(qname, rtype)``."""
    latest = (instances.groupBy("qname", "rtype")
              .agg(F.max_by(F.struct("resolved_at", "ok", "recs"), "resolved_at").alias("l")))
    return latest.select(
        "qname", "rtype",
        F.col("l.resolved_at").alias("resolved_at"),
        F.when(F.col("l.ok"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(F.col("l.ok"), F.transform(F.array_sort("l.recs"), lambda r: r["rdata"]))
        .alias("records"))


def latest_lookups(answers: DataFrame) -> DataFrame:
    """One row per ``(qname, rtype)``: ``resolved_at`` of its latest lookup,
    ``status`` ('ok' when any of that lookup's rows is ok, else 'error') and
    ``records``, the rdata of its ok rows ordered by pos then rdata, unknown
    (NULL) values last (NULL for 'error').  Names and rdata are kept exactly
    as recorded."""
    return latest_of_instances(lookup_instances(answers))


def resolved_domains(answers: DataFrame) -> DataFrame:
    """Distinct ``qname`` of NS rows, as ``domain``: the names whose
    resolution was attempted."""
    return (answers.where(F.col("rtype") == "NS")
            .select(F.col("qname").alias("domain")).distinct())


# The lookups a profile reads, as (host prefix, record type); '' is the
# domain itself.
SLOTS = (("", "NS"), ("", "A"), ("", "CNAME"), ("", "MX"), ("", "TXT"),
         ("www", "A"), ("www", "CNAME"), ("mail", "A"), ("mail", "MX"), ("mail", "TXT"),
         ("_dmarc", "TXT"), ("_dmarc.mail", "TXT"), ("default._bimi", "TXT"))


def slot_name(prefix: str, rtype: str) -> str:
    """Column holding the latest lookup of ``<prefix>.<domain>`` for
    ``rtype``."""
    return "lk_" + (prefix.replace(".", "_") or "apex") + "_" + rtype


def owners(qname: str = "qname") -> Column:
    """The domains whose profile reads a looked-up name, as structs of
    ``owner`` and host ``prefix``: the name itself, and what is left without
    each prefix."""
    q = F.col(qname)
    found = [F.struct(q.alias("owner"), F.lit("").alias("prefix"))]
    for p in OWNED_PREFIXES:
        found.append(F.when(q.startswith(p + "."), F.struct(
            F.substring(q, len(p) + 2, 1 << 20).alias("owner"), F.lit(p).alias("prefix"))))
    return F.filter(F.array(*found), lambda o: o.isNotNull())


def domain_lookups(latest: DataFrame) -> DataFrame:
    """``(domain, refreshed_at, lk_...)`` for every resolved domain.

    Each ``lk_<host>_<type>`` column is ``struct(ok, records, resolved_at)``
    for the latest lookup of that host and record type, NULL when none was
    recorded (see :data:`SLOTS`).  ``refreshed_at`` is the newest
    ``resolved_at`` among them.  Lookups are gathered per owning domain with
    one shuffle; each group holds at most a few dozen small structs."""
    fact = F.struct(F.col("o.prefix").alias("prefix"), "rtype",
                    (F.col("status") == "ok").alias("ok"), "records", "resolved_at")
    grouped = (latest.where(F.col("rtype").isin(*OWNED_RTYPES))
               .select(F.explode(owners()).alias("o"),
                       "rtype", "status", "records", "resolved_at")
               .select(F.col("o.owner").alias("domain"), fact.alias("f"))
               .groupBy("domain")
               .agg(F.collect_list("f").alias("lookups"),
                    F.max("f.resolved_at").alias("refreshed_at")))

    def pick(prefix: str, rtype: str):
        hit = F.filter("lookups", lambda x: (x["prefix"] == prefix) & (x["rtype"] == rtype))
        got = first_item(hit)
        return F.when(got.isNotNull(), F.struct(got["ok"].alias("ok"), got["records"].alias("records"),
                                                got["resolved_at"].alias("resolved_at")))

    return (grouped.select("domain", "refreshed_at",
                           *[pick(p, t).alias(slot_name(p, t)) for p, t in SLOTS])
            .where(F.col(slot_name("", "NS")).isNotNull()))


# ---------------------------------------------------------------- accessors

def lookup(prefix: str, rtype: str) -> Column:
    """The latest lookup struct of ``<prefix>.<domain>`` for ``rtype``, or
    NULL when none was recorded."""
    return F.col(slot_name(prefix, rtype))


def is_ok(prefix: str, rtype: str) -> Column:
    """True when that lookup exists and succeeded."""
    return F.coalesce(lookup(prefix, rtype)["ok"], F.lit(False))


def records(prefix: str, rtype: str) -> Column:
    """Records of a successful lookup in answer order; NULL when it failed
    or is absent."""
    lk = lookup(prefix, rtype)
    return F.when(lk["ok"], lk["records"])


def names_list(recs: Column) -> Column:
    """Records with trailing dots removed."""
    return F.transform(recs, lambda r: strip_trailing_dots(r))


def address_list(prefix: str = "") -> Column:
    """``', '``-joined A records, or 'None'."""
    return join_or(records(prefix, "A"), "None")


def first_address(prefix: str = "") -> Column:
    """Lowest-pos A record, NULL when the lookup failed or is absent."""
    return first_item(records(prefix, "A"))


def ns_list(failure: str = "No Result") -> Column:
    """Apex name servers, dots removed, case kept; ``failure`` otherwise."""
    return join_or(names_list(records("", "NS")), failure)


def alias_list(prefix: str = "") -> Column:
    """CNAME records, dots removed, joined and lower-cased; 'none' when the
    lookup failed or is absent."""
    return F.lower(join_or(names_list(records(prefix, "CNAME")), "None"))


def mx_list(prefix: str = "") -> Column:
    """Exchangers as ``'<pref>: <host>'`` in answer order, lower-cased;
    'None' when the lookup failed or is absent."""
    recs = records(prefix, "MX")
    pieces = F.transform(recs, lambda r: strip_trailing_dots(
        F.regexp_replace(r, r"^(\S*) ", "$1: ")))
    text = F.lower(F.rtrim(F.array_join(pieces, ", "), F.lit(", ")))
    return F.when(F.exists(recs, lambda x: x.isNotNull()), text).otherwise(F.lit("None"))


def mx_host(prefix: str = "") -> Column:
    """Host of the first-listed exchanger, whatever its preference; '' for
    the null exchanger; NULL when the MX lookup failed or is absent."""
    return exchanger_host(first_item(records(prefix, "MX")))


def policy_record(txt_prefix: str, mx_prefix: str, needle: str,
                  no_match: str = "None") -> Column:
    """Last TXT record at ``<txt_prefix>.<domain>`` whose lower-cased text
    contains ``needle``, outer quotes removed.

    'None' unless ``<mx_prefix>.<domain>`` has a successful MX lookup and the
    TXT lookup succeeded; ``no_match`` when records exist but none matches."""
    txt = records(txt_prefix, "TXT")
    hits = F.filter(txt, lambda r: F.lower(r).contains(needle))
    value = F.when(F.size(hits) > 0, strip_outer_quotes(last_item(hits))).otherwise(F.lit(no_match))
    return F.when(is_ok(mx_prefix, "MX") & txt.isNotNull(), value).otherwise(F.lit("None"))


def bimi_record() -> Column:
    """Last TXT record at ``default._bimi.<domain>``, quotes kept; 'None'
    without a successful MX lookup or BIMI answer."""
    txt = records("default._bimi", "TXT")
    return F.when(is_ok("", "MX") & txt.isNotNull(), last_item(txt)).otherwise(F.lit("None"))


def ip_int() -> Column:
    """First apex address as an unsigned integer, NULL without one."""
    return ipv4_to_int(first_address(""))


# ------------------------------------------------------------ reverse names

def ptr_answers(latest: DataFrame) -> DataFrame:
    """``(ptr_key, ptr_ok, ptr_last)``: per PTR question (an address text),
    whether its latest lookup succeeded and its highest-pos record."""
    return (latest.where(F.col("rtype") == "PTR")
            .select(F.col("qname").alias("ptr_key"),
                    (F.col("status") == "ok").alias("ptr_ok"),
                    last_item("records").alias("ptr_last")))


def add_reverse_names(df: DataFrame, latest: DataFrame,
                      keys: dict[str, Column]) -> DataFrame:
    """Add one reverse-name column per entry of ``keys`` (output column ->
    address-text expression over ``df``).

    The value is NULL when the key is NULL, or its PTR lookup failed or is
    absent; 'None' when the answer equals the key itself; else the answer
    with trailing dots removed, case kept.  All keys go through a single
    join: rows are exploded to ``(domain, column, key)``, joined once to the
    PTR answers (hot addresses split off, see
    :func:`domainlens.operators.joins.hot_key_join`) and folded back per
    domain."""
    kinds = F.array(*[F.struct(F.lit(name).alias("kind"), expr.alias("key"))
                      for name, expr in keys.items()])
    wanted = (df.select("domain", F.explode(kinds).alias("k"))
              .select("domain", "k.kind", "k.key")
              .where(F.col("key").isNotNull()))
    ptr = ptr_answers(latest).withColumnRenamed("ptr_key", "key")
    value = F.when(F.col("ptr_ok"),
                   F.when(F.col("ptr_last") == F.col("key"), F.lit("None"))
                   .otherwise(strip_trailing_dots("ptr_last")))
    # One address (a parking or shared-hosting address) may be the key of a
    # large share of all domains: split such keys off onto a broadcast.
    found = (hot_key_join(wanted, ptr, "key", "inner")
             .select("domain", "kind", value.alias("v"))
             .where(F.col("v").isNotNull())
             .groupBy("domain")
             .agg(*[F.max(F.when(F.col("kind") == name, F.col("v"))).alias("_rev_" + name)
                    for name in keys]))
    out = df.join(found, "domain", "left")
    for name in keys:
        out = out.withColumnRenamed("_rev_" + name, name)
    return out


def resolve_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Attach the latest recorded answer to every ``(qname, rtype)``
    question: ``status``, ``records`` and ``resolved_at``.  A question
    without any recorded row counts as a failed lookup ('error'), so one
    missing answer never fails the job.  Questions are deduplicated first,
    so a PTR question shared by many domains is asked once."""
    q = questions.select("qname", "rtype").distinct()
    found = latest_lookups(answers)
    return (q.join(found, ["qname", "rtype"], "left")
            .select("qname", "rtype", "resolved_at",
                    F.coalesce("status", F.lit("error")).alias("status"), "records"))
