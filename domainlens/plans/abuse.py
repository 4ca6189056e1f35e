"""Where listed domains meet the threat lists, whom their contacts' mail reaches, and
which names imitate popular ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.functions.ipv4 import ipv4_to_int
from domainlens.functions.names import exchanger_host, host_of_entry, last_label, normalize_name, strip_trailing_dots, usable_name
from domainlens.operators import dns
from domainlens.operators.joins import hot_key_join, join_asn_range
from domainlens.session import materialize, read_table


def _threat_hosts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "threat_hosts").select(host_of_entry("full_domain").alias("host")).where("host <> ''").distinct()


def abuse_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per top-level label, name server and network owner: the distinct names
    listed in it, and how many of them a threat list names (the name itself or a host
    under it).

    Names are reduced to one row per group before they are counted, so a parking
    address or name server with a third of the feed is combined where it is read."""
    rows = materialize(read_table(spark, base, "domain_feed").select(normalize_name("domain").alias("name"), "ns", "ip")
                       .where(usable_name("name")).distinct())
    server = F.lower(strip_trailing_dots(F.trim(F.col("part"))))
    networks = join_asn_range(rows.select("name", ipv4_to_int("ip").alias("ip_int")).where("ip_int is not null").distinct(),
                              read_table(spark, base, "asn_ip4"))
    groups = (rows.select(F.lit("tld").alias("kind"), last_label("name").alias("group_name"), "name")
              .union(rows.select("name", F.explode(F.split("ns", ",")).alias("part")).select(F.lit("name_server"), server, "name"))
              .union(networks.select(F.lit("network"), "isp", "name"))
              .where(usable_name("group_name")).distinct())
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    bad = _threat_hosts(spark, base).select(F.explode(tails).alias("name")).distinct().withColumn("bad", F.lit(1))
    return (groups.join(bad, "name", "left").groupBy("kind", "group_name")
            .agg(F.count(F.lit(1)).alias("domains"), F.count("bad").alias("bad_domains"))
            .withColumn("bad_share", F.col("bad_domains") / F.col("domains")))


def contact_mail_screening(spark: SparkSession, base: str) -> DataFrame:
    """Per contact address of the feed: its mail domain (NULL if the address is
    malformed), whether that takes mail by its latest exchanger lookup (NULL: never
    looked up), is webmail, or stands on a threat list.

    What is known of a mail domain is gathered into one row first; a webmail domain
    that very many contacts share is split off the join."""
    contacts = (read_table(spark, base, "domain_feed").select(F.lower(F.trim("email")).alias("contact")).where("contact <> ''").distinct())
    domain = F.when(F.col("contact").rlike(r"\A[^@ ]+@[^@ ]+\z"), strip_trailing_dots(F.substring_index("contact", "@", -1)))
    contacts = materialize(contacts.withColumn("mail_domain", domain))
    answers = read_table(spark, base, "dns_answers").unionByName(read_table(spark, base, "dns_rechecks"))
    takes = F.coalesce(F.exists("records", lambda r: F.coalesce(exchanger_host(r) != "", F.lit(False))), F.lit(False))
    unknown, no = F.lit(None).cast("boolean"), F.lit(False)
    facts = (dns.latest_lookups(answers.where("rtype = 'MX'")).select(
                F.col("qname").alias("mail_domain"), takes.alias("takes_mail"), no.alias("is_webmail"), no.alias("is_threat"))
             .union(read_table(spark, base, "webmail").where("is_webmail").select("domain", unknown, F.lit(True), no))
             .union(_threat_hosts(spark, base).select("host", unknown, no, F.lit(True)))
             .groupBy("mail_domain").agg(*[F.max(c).alias(c) for c in ("takes_mail", "is_webmail", "is_threat")]))
    found = hot_key_join(contacts.where("mail_domain is not null"), facts, "mail_domain", "left")
    rest = contacts.where("mail_domain is null").select("mail_domain", "contact", unknown.alias("takes_mail"), no.alias("is_webmail"), no.alias("is_threat"))
    return found.unionByName(rest).select("contact", "mail_domain", "takes_mail", *[
        F.coalesce(c, no).alias(c) for c in ("is_webmail", "is_threat")])


def _parts(length: Column) -> Column:
    """Into how many parts a name is cut: short ones into more, so that what is left
    without two of them still tells names apart."""
    return F.when(length < 16, 8).otherwise(5)


def _remainders(texts: DataFrame, text: str, edits: int) -> DataFrame:
    """The rows with ``form``: hashes of what stays of a name when two of its parts are
    left out, for every name that ``text`` may have been before up to ``edits`` edits
    inside those parts.

    Edits move what follows them: by ``a`` characters between the two parts, by ``b``
    after them, which is also the change in length."""
    moves = range(-edits, edits + 1)
    cuts = [(parts, i, j, a, b) for parts in (5, 8) for i in range(parts) for j in range(i + 1, parts) for b in moves for a in moves
            if abs(a) + abs(b - a) <= edits and (a == 0 or j > i + 1)]  # neighbours have nothing between them
    cut = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip("kijab", row)]) for row in cuts]))
    size = F.length(text) - F.col("b")
    edge = lambda part: F.floor(part * size / F.col("k")).cast("int")
    i, j, a, b = (F.col(c) for c in "ijab")
    kept = F.concat(F.substring(text, F.lit(1), edge(i)), F.substring(text, edge(i + 1) + a + 1, edge(j) - edge(i + 1)),
                    F.substring(text, edge(j + 1) + b + 1, F.length(text)))
    return (texts.select("*", cut.alias("cut")).select(*texts.columns, "cut.*").where((size >= 0) & (F.col("k") == _parts(size)))
            .select(*texts.columns, F.xxhash64(size, i, j, kept).alias("form")))


def near_names(names: DataFrame, popular: DataFrame) -> DataFrame:
    """All pairs of a ``name`` and a ``popular`` one that are one or two ``edits`` (an
    inserted, deleted or replaced character) apart, with the other columns of both.

    Two edits touch at most two of a name's parts, so the rest of it stands in the
    popular name too, and candidates meet in an equi-join on such remainders; no name
    is compared with every popular one.  A name has 10 to 28 of them; the many ways in
    which edits may have moved the rest are spelled out for the popular names, which
    are few beside the listed ones but too many, so multiplied, for a broadcast.
    Names much longer than any popular one take no part."""
    longest = popular.agg(F.max(F.length("popular"))).first()[0] or 0
    asked = _remainders(names.where(F.length("name") <= longest + 2), "name", 0)
    return (asked.join(_remainders(popular, "popular", 2).hint("merge"), "form")
            .drop("form").withColumn("edits", F.levenshtein("name", "popular", 2))
            .where("edits between 1 and 2").distinct())


def lookalike_domains(spark: SparkSession, base: str) -> DataFrame:
    """Listed names that imitate a popular domain: one or two edits away from
    it and not popular themselves, with its best rank and the name's first day."""
    popular = (read_table(spark, base, "top_domains").groupBy(F.lower("domain").alias("popular"))
               .agg(F.min("top_domain_rank").cast("int").alias("top_domain_rank")))
    names = (read_table(spark, base, "domain_feed").groupBy(normalize_name("domain").alias("name"))
             .agg(F.min("feed_date").alias("first_listed")).where("name <> ''")
             .join(popular.select(F.col("popular").alias("name")), "name", "left_anti"))
    return near_names(names, popular).select("name", "popular", "edits", "top_domain_rank", "first_listed")
