"""Per-domain DNS columns, flags and lookup joins as stand-alone jobs.

Each job takes ``(spark, base)``, where ``base`` is the folder holding the
Parquet tables, and returns a lazy DataFrame.  Resolved domains are the
distinct names with an NS lookup; every value comes from the latest lookup
of a name and record type (see :mod:`domainlens.operators.dns`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.functions.names import last_label, normalize_name
from domainlens.operators import dns, flags, joins
from domainlens.operators.joins import hot_key_join
from domainlens.operators.dedup import one_row_per_key
from domainlens.operators.lookups import earliest_create_dates, threat_flags
from domainlens.operators.suffix import add_public_suffixes, split_hosts
from domainlens.session import read_table, run_date_after


def _bundle(spark: SparkSession, base: str):
    answers = read_table(spark, base, "dns_answers")
    latest = dns.latest_lookups(answers)
    return answers, latest, dns.domain_lookups(latest)


def _with_mx_parts(df: DataFrame, rules: DataFrame, prefixes=("",)) -> DataFrame:
    """Add ``mx_domain``/``mx_suffix`` (and the ``mail_`` pair) from the first
    exchanger of the apex (and mail host)."""
    hosts = {}
    cols = []
    for p in prefixes:
        name = "mail_mx_host" if p == "mail" else "mx_host"
        out = ("mail_mx_suffix", "mail_mx_domain") if p == "mail" else ("mx_suffix", "mx_domain")
        cols.append(dns.mx_host(p).alias(name))
        hosts[name] = out
    return add_public_suffixes(df.select("*", *cols), "domain", hosts, rules)


def _with_ptr(df: DataFrame, latest: DataFrame) -> DataFrame:
    """Add the clean ``ptr`` column: 'None' when the address lookup failed
    or is absent, NULL when the reverse lookup failed or is absent."""
    out = dns.add_reverse_names(df.withColumn("_first_a", dns.first_address("")), latest,
                                {"_ptr": F.col("_first_a")})
    return out.withColumn("ptr", F.when(~dns.is_ok("", "A"), F.lit("None"))
                          .otherwise(F.col("_ptr"))).drop("_first_a", "_ptr")


# ------------------------------------------------------------- raw answers

def dns_latest_answers(spark: SparkSession, base: str) -> DataFrame:
    """Latest lookup per name and record type with its status and ordered
    records."""
    return dns.latest_lookups(read_table(spark, base, "dns_answers"))


def dns_failure_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per record type: latest lookups, how many failed, and the share."""
    latest = dns.latest_lookups(read_table(spark, base, "dns_answers"))
    return (latest.groupBy("rtype")
            .agg(F.count(F.lit(1)).alias("lookups"),
                 F.count_if(F.col("status") != "ok").alias("failed"))
            .withColumn("failed_share", F.col("failed").cast("double") / F.col("lookups")))


def dns_question_plan(spark: SparkSession, base: str) -> DataFrame:
    """Questions to ask for the feed's names in two rounds: base lookups,
    then PTR and TXT policy lookups called for by round-1 answers."""
    names = (read_table(spark, base, "domain_feed")
             .select(normalize_name("domain").alias("d"))
             .where(F.col("d").isNotNull() & (F.col("d") != "")).distinct())
    base_q = [("", "NS"), ("", "A"), ("", "CNAME"), ("", "MX"), ("www", "A"), ("www", "CNAME"),
              ("mail", "A"), ("mail", "MX")]
    def qname(prefix: str):
        return F.col("d") if not prefix else F.concat(F.lit(prefix + "."), F.col("d"))

    r1 = names.select("d", F.explode(F.array(*[
        F.struct(F.lit(p).alias("prefix"), qname(p).alias("qname"), F.lit(t).alias("rtype"))
        for p, t in base_q])).alias("q")).select("d", "q.*")
    latest = dns.latest_lookups(read_table(spark, base, "dns_answers")).where(
        F.col("rtype").isin("A", "MX") & (F.col("status") == "ok"))
    hit = r1.join(latest.select("qname", "rtype", "records"), ["qname", "rtype"])
    p, t, recs = F.col("prefix"), F.col("rtype"), F.col("records")
    follow = F.array(
        F.when((p == "") & (t == "A"),
               F.struct(F.element_at(recs, 1).alias("qname"), F.lit("PTR").alias("rtype"))),
        F.when((p != "") & (t == "A") & F.exists(recs, lambda x: x.isNotNull()),
               F.struct(F.array_join(recs, ", ").alias("qname"), F.lit("PTR").alias("rtype"))),
        F.when(t == "MX", F.struct(F.col("qname"), F.lit("TXT").alias("rtype"))),
        F.when(t == "MX", F.struct(F.concat(F.lit("_dmarc."), F.col("qname")).alias("qname"),
                                   F.lit("TXT").alias("rtype"))))
    # A follow-up question needs a name: an address record without text asks nothing.
    r2 = (hit.select(F.explode(F.filter(follow, lambda x: x["qname"].isNotNull())).alias("q"))
          .select(F.lit(2).alias("round"), "q.qname", "q.rtype"))
    return (r1.select(F.lit(1).alias("round"), "qname", "rtype")
            .unionByName(r2).distinct())


# --------------------------------------------------------- profile columns

def dns_a_records(spark: SparkSession, base: str) -> DataFrame:
    """Address list in answer order and the first address as an integer."""
    _, _, dl = _bundle(spark, base)
    return dl.select("domain", dns.address_list("").alias("a"), dns.ip_int().alias("ip_int"))


def dns_ns_records(spark: SparkSession, base: str) -> DataFrame:
    """Name servers in answer order, case kept; 'No Result' on failure."""
    _, _, dl = _bundle(spark, base)
    return dl.select("domain", dns.ns_list("No Result").alias("ns"))


def dns_cname_records(spark: SparkSession, base: str) -> DataFrame:
    """Apex aliases, lower-cased; 'none' on failure."""
    _, _, dl = _bundle(spark, base)
    return dl.select("domain", dns.alias_list("").alias("cname"))


def dns_mx_records(spark: SparkSession, base: str) -> DataFrame:
    """Exchangers as 'preference: host' in answer order."""
    _, _, dl = _bundle(spark, base)
    return dl.select("domain", dns.mx_list("").alias("mx"))


def mx_provider(spark: SparkSession, base: str) -> DataFrame:
    """Provider domain and full public suffix of the first exchanger."""
    _, _, dl = _bundle(spark, base)
    rules = read_table(spark, base, "suffix_rules")
    return _with_mx_parts(dl, rules).select(
        "domain", "mx_domain", "mx_suffix")


def dns_ptr_records(spark: SparkSession, base: str) -> DataFrame:
    """Reverse name of the first address."""
    _, latest, dl = _bundle(spark, base)
    return _with_ptr(dl, latest).select("domain", "ptr")


def dns_spf_records(spark: SparkSession, base: str) -> DataFrame:
    """Last SPF-like TXT record when the domain has exchangers."""
    _, _, dl = _bundle(spark, base)
    return dl.select("domain", dns.policy_record("", "", "spf").alias("spf"))


def dns_dmarc_records(spark: SparkSession, base: str) -> DataFrame:
    """Last DMARC-like record at ``_dmarc.<domain>``."""
    _, _, dl = _bundle(spark, base)
    return dl.select("domain", dns.policy_record("_dmarc", "", "dmarc").alias("dmarc"))


def dns_bimi_records(spark: SparkSession, base: str) -> DataFrame:
    """Last BIMI record, quotes kept."""
    _, _, dl = _bundle(spark, base)
    return dl.select("domain", dns.bimi_record().alias("bimi"))


def www_profile(spark: SparkSession, base: str) -> DataFrame:
    """Addresses, reverse name and alias of ``www.<domain>``."""
    _, latest, dl = _bundle(spark, base)
    df = dl.select("domain", dns.address_list("www").alias("www"),
                   dns.alias_list("www").alias("www_cname"))
    df = dns.add_reverse_names(df, latest, {"_p": F.when(F.col("www") != "None", F.col("www"))})
    return df.select("domain", "www",
                     F.when(F.col("www") == "None", F.lit("None")).otherwise(F.col("_p"))
                     .alias("www_ptr"), "www_cname")


def mail_profile(spark: SparkSession, base: str) -> DataFrame:
    """The seven columns of ``mail.<domain>``."""
    _, latest, dl = _bundle(spark, base)
    rules = read_table(spark, base, "suffix_rules")
    df = dl.select("*", dns.address_list("mail").alias("mail_a"),
                   dns.mx_list("mail").alias("mail_mx"),
                   dns.policy_record("mail", "mail", "spf").alias("mail_spf"),
                   dns.policy_record("_dmarc.mail", "mail", "dmarc").alias("mail_dmarc"))
    df = _with_mx_parts(df, rules, ("mail",))
    df = dns.add_reverse_names(df, latest, {"_p": F.when(F.col("mail_a") != "None", F.col("mail_a"))})
    return df.select("domain", "mail_a", "mail_mx", "mail_mx_domain", "mail_mx_suffix",
                     "mail_spf", "mail_dmarc",
                     F.when(F.col("mail_a") == "None", F.lit("None")).otherwise(F.col("_p"))
                     .alias("mail_ptr"))


# ------------------------------------------------------------------- flags

def spf_block_flag(spark: SparkSession, base: str) -> DataFrame:
    """SPF policy and whether it rejects all senders."""
    _, _, dl = _bundle(spark, base)
    df = dl.select("domain", dns.policy_record("", "", "spf").alias("spf"))
    return df.withColumn("is_spf_block", flags.spf_block())


def mailable_flag(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Whether the domain can receive mail (exchanger or reverse name)."""
    _, latest, dl = _bundle(spark, base)
    rules = read_table(spark, base, "suffix_rules")
    df = _with_mx_parts(dl, rules, ("", "mail"))
    df = _with_ptr(df, latest)
    return df.select("domain", flags.mailable(strict).alias("is_mailable"))


def _parked_status(dl: DataFrame, rules: DataFrame, mx_status: DataFrame) -> DataFrame:
    """``(domain, lookups, status_parked)``: whether some provider row of the
    first exchanger's registered domain has status 'Parked Domain'."""
    df = _with_mx_parts(dl, rules)
    parked = (mx_status.groupBy("mx_domain")
              .agg(F.bool_or(F.coalesce(F.col("mx_status_flag") == "Parked Domain",
                                        F.lit(False))).alias("status_parked")))
    return (df.join(parked, "mx_domain", "left")
            .withColumn("status_parked", F.coalesce("status_parked", F.lit(False))))


def parked_flag_clean(spark: SparkSession, base: str) -> DataFrame:
    """Parking under the clean rules."""
    _, latest, dl = _bundle(spark, base)
    rules = read_table(spark, base, "suffix_rules")
    df = _parked_status(dl, rules, read_table(spark, base, "mx_status"))
    df = _with_ptr(df, latest)
    df = df.select("domain", "status_parked", "ptr", dns.alias_list("www").alias("www_cname"),
                   dns.ns_list("").alias("ns"))
    return df.select("domain", flags.parked_clean(
        F.when(F.col("status_parked"), F.lit("Parked Domain"))).alias("is_parked"))


def parked_flag_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Parking under the refresh rules, reading name servers from every feed
    row of the domain."""
    _, _, dl = _bundle(spark, base)
    rules = read_table(spark, base, "suffix_rules")
    df = _parked_status(dl, rules, read_table(spark, base, "mx_status"))
    feed_ns = (read_table(spark, base, "domain_feed")
               .select(normalize_name("domain").alias("domain"), "ns")
               .where(flags.contains_any("ns", flags.REFRESH_NS_PARKING))
               .select("domain").distinct().withColumn("ns_parked", F.lit(True)))
    df = df.join(feed_ns, "domain", "left")
    parked = (F.col("status_parked")
              | flags.contains_any(F.lower(dns.alias_list("www")), flags.REFRESH_WWW_CNAME_PARKING)
              | F.coalesce(F.col("ns_parked"), F.lit(False))
              | flags.contains_any(F.array_join(dns.records("", "A"), ", "),
                                   flags.REFRESH_PARKING_ADDRESSES))
    return df.select("domain", parked.alias("is_parked"))


def new_domain_flag(spark: SparkSession, base: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Creation date and whether it lies fewer than 31 days before the run
    date (default: the day after the newest recorded answer)."""
    answers = read_table(spark, base, "dns_answers")
    as_of = as_of or run_date_after(answers, "resolved_at")
    cd = earliest_create_dates(read_table(spark, base, "creation_dates"))
    df = joins.join_create_date(dns.resolved_domains(answers), cd)
    return df.select("domain", "create_date", flags.new_domain(as_of).alias("is_new_domain"))


# ------------------------------------------------------------- lookup joins

def threat_list_join(spark: SparkSession, base: str) -> DataFrame:
    """Phishing and malware flags of each resolved domain."""
    answers = read_table(spark, base, "dns_answers")
    rules = read_table(spark, base, "suffix_rules")
    threats = read_table(spark, base, "threat_hosts")
    return joins.join_threat_flags(dns.resolved_domains(answers), threat_flags(threats, rules))


def webmail_join(spark: SparkSession, base: str) -> DataFrame:
    """Webmail attributes, one row per matching webmail row."""
    answers = read_table(spark, base, "dns_answers")
    return joins.join_webmail(dns.resolved_domains(answers), read_table(spark, base, "webmail"))


def top_rank_join(spark: SparkSession, base: str) -> DataFrame:
    """Popularity rank, one row per matching rank row."""
    answers = read_table(spark, base, "dns_answers")
    return joins.join_top_rank(dns.resolved_domains(answers), read_table(spark, base, "top_domains"))


def create_date_join(spark: SparkSession, base: str) -> DataFrame:
    """Earliest creation date of each resolved domain."""
    answers = read_table(spark, base, "dns_answers")
    cd = earliest_create_dates(read_table(spark, base, "creation_dates"))
    return joins.join_create_date(dns.resolved_domains(answers), cd)


def tld_join(spark: SparkSession, base: str) -> DataFrame:
    """Registry attributes of the domain's last label."""
    answers = read_table(spark, base, "dns_answers")
    df = dns.resolved_domains(answers).withColumn("suffix", last_label("domain"))
    return joins.join_tld(df, read_table(spark, base, "tld_lookup"))


def _first_ip(spark: SparkSession, base: str) -> DataFrame:
    _, _, dl = _bundle(spark, base)
    return dl.select("domain", dns.ip_int().alias("ip_int"))


def asn_range_join(spark: SparkSession, base: str) -> DataFrame:
    """Network owner of the first address, one row per containing range."""
    df = joins.join_asn_range(_first_ip(spark, base), read_table(spark, base, "asn_ip4"))
    return df.select("domain", "ip_int", "isp", "isp_country")


def hosting_isp_share(spark: SparkSession, base: str) -> DataFrame:
    """Resolved domains per network owner of their first address."""
    df = asn_range_join(spark, base)
    return df.groupBy("isp").agg(F.count_distinct("domain").alias("domains"))


def one_row_per_domain(spark: SparkSession, base: str) -> DataFrame:
    """Range-join fan-out reduced to one row per domain: the smallest by
    (isp, isp_country, start_int, end_int), NULLs last."""
    df = joins.join_asn_range(_first_ip(spark, base), read_table(spark, base, "asn_ip4"),
                              keep=("isp", "isp_country", "start_int", "end_int"))
    order = [F.col(c).asc_nulls_last() for c in ("isp", "isp_country", "start_int", "end_int")]
    return one_row_per_key(df, ["domain"], order).select(
        "domain", "ip_int", "start_int", "end_int", "isp", "isp_country")


def mx_status_join(spark: SparkSession, base: str) -> DataFrame:
    """Provider attributes through the first exchanger's registered domain."""
    _, _, dl = _bundle(spark, base)
    rules = read_table(spark, base, "suffix_rules")
    df = _with_mx_parts(dl, rules).select("domain", "mx_domain")
    df = joins.join_mx_status(df, read_table(spark, base, "mx_status"))
    return df.select("domain", "mx_domain", "mbp", "type", "country", "mx_status_flag",
                     "is_mailable", "is_disposable", "is_known_mbp")


def _provider_status(dl: DataFrame, rules: DataFrame, mx_status: DataFrame) -> DataFrame:
    """One provider row per domain (smallest by status, name, type, country,
    NULLs last) with the mx-suffix override applied."""
    vals = ["mx_status_flag", "mbp", "type", "country"]
    df = _with_mx_parts(dl, rules).select(
        "domain", "mx_domain", "mx_suffix")
    one = (mx_status.groupBy("mx_domain")
           .agg(F.min_by(F.struct(*vals), joins.nulls_last_key(*vals)).alias("v"))
           .select("mx_domain", *[F.col("v." + c).alias(c) for c in vals]))
    return df.join(one, "mx_domain", "left")


def mx_suffix_override(spark: SparkSession, base: str) -> DataFrame:
    """Provider status overridden by the exchanger suffix's status row."""
    _, _, dl = _bundle(spark, base)
    rules = read_table(spark, base, "suffix_rules")
    df = _provider_status(dl, rules, read_table(spark, base, "mx_status"))
    df = joins.override_by_mx_suffix(df, read_table(spark, base, "mx_suffix"))
    return df.select("domain", "mx_suffix", "mx_status_flag", "mbp", "type", "country")


def tld_longest_match(spark: SparkSession, base: str) -> DataFrame:
    """Longest registry entry ending each public suffix of the feed."""
    names = (read_table(spark, base, "domain_feed")
             .select(normalize_name("domain").alias("name")))
    parts = split_hosts(names, "name", read_table(spark, base, "suffix_rules"))
    sfx = parts.where(F.col("suffix") != "").select("suffix")
    return joins.longest_tld_match(sfx, read_table(spark, base, "tld_lookup"))


def feed_attach_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each feed row with the address result of its normalized name: the
    answers of resolved names, NULL for unresolved or unusable names."""
    _, _, dl = _bundle(spark, base)
    feed = read_table(spark, base, "domain_feed").select(
        "feed_date", "domain", "ip", normalize_name("domain").alias("name"))
    found = dl.select(F.col("domain").alias("name"), dns.address_list("").alias("a"),
                      dns.ip_int().alias("ip_int"))
    # A name listed very often would otherwise send all its rows to one task.
    return (hot_key_join(feed, found, "name", "left")
            .select("feed_date", "domain", "ip", "name", "a", "ip_int"))
