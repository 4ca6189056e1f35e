"""Enrichment joins.  Every join is a left outer join that keeps the input's
rows; a lookup with repeated keys multiplies them, as in the stored
enrichment, and :func:`domainlens.operators.dedup.one_row_per_domain` undoes
that fan-out at the end.

No lookup is hinted blindly: the planner broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-plans with the real size of each shuffle stage.
Lookups that grow with the data (threat lists, popularity ranks, creation
dates) therefore become sort-merge joins keyed by ``domain``, which reuse the
domain partitioning of the profile instead of reshuffling it.  The range
join broadcasts its table only while that is small in rows and text; a larger one,
or one with very wide ranges, is cut into aligned blocks and joined by shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the address dropped to form a range-join bucket (a /16 block).
ASN_BUCKET_BITS = 16
# Most (range, bucket) rows, and characters of text in them, that the range join broadcasts.
ASN_BROADCAST_ROWS = 50_000
ASN_BROADCAST_CHARS = 20_000_000


def join_tld(df: DataFrame, tld_lookup: DataFrame, on: str = "suffix") -> DataFrame:
    """Add ``tld_country`` and ``tld_manager`` where ``tld1`` equals
    ``on`` exactly."""
    t = tld_lookup.select(F.col("tld1").alias("_tld1"), "tld_country", "tld_manager")
    return df.join(t, df[on] == t["_tld1"], "left").drop("_tld1")


def join_mx_status(df: DataFrame, mx_status: DataFrame) -> DataFrame:
    """Add provider attributes by ``mx_domain``; the three flags default to
    false when NULL or unmatched."""
    m = mx_status.select(
        F.col("mx_domain").alias("_mxd"), "mbp", "type", "country", "mx_status_flag",
        "is_mailable", "is_disposable", "is_known_mbp")
    out = df.join(m, df["mx_domain"] == m["_mxd"], "left")
    flags = ("is_mailable", "is_disposable", "is_known_mbp")
    return out.select(*[F.coalesce(F.col(c), F.lit(False)).alias(c) if c in flags else F.col(c)
                        for c in out.columns if c != "_mxd"])


def join_flag_lookup(df: DataFrame, lookup: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag`` from a ``(domain, flag)`` lookup, false when
    absent or NULL."""
    lk = lookup.select(F.col("domain").alias("_fd"), flag)
    return (df.join(lk, df["domain"] == lk["_fd"], "left").drop("_fd")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def join_threat_lists(df: DataFrame, phishing: DataFrame, malware: DataFrame) -> DataFrame:
    """Add ``is_phishing`` and ``is_malware`` (never NULL)."""
    return join_flag_lookup(join_flag_lookup(df, phishing, "is_phishing"), malware, "is_malware")


def join_threat_flags(df: DataFrame, threats: DataFrame) -> DataFrame:
    """Add ``is_phishing`` and ``is_malware`` from one ``(domain,
    is_phishing, is_malware)`` lookup, false when absent."""
    t = threats.select(F.col("domain").alias("_td"), "is_phishing", "is_malware")
    out = df.join(t, df["domain"] == t["_td"], "left")
    return out.select(*[F.coalesce(F.col(c), F.lit(False)).alias(c)
                        if c in ("is_phishing", "is_malware") else F.col(c)
                        for c in out.columns if c != "_td"])


def join_webmail(df: DataFrame, webmail: DataFrame) -> DataFrame:
    """Add ``wm_country``, ``wm_group`` and ``is_webmail`` (false when
    unmatched or NULL)."""
    w = webmail.select(F.col("domain").alias("_wd"), "wm_country", "wm_group", "is_webmail")
    return (df.join(w, df["domain"] == w["_wd"], "left").drop("_wd")
            .withColumn("is_webmail", F.coalesce(F.col("is_webmail"), F.lit(False))))


def join_top_rank(df: DataFrame, top: DataFrame) -> DataFrame:
    """Add ``top_domain_rank``; NULL when unranked, one row per rank row."""
    t = top.select(F.col("domain").alias("_td"), F.col("top_domain_rank").cast("int"))
    return df.join(t, df["domain"] == t["_td"], "left").drop("_td")


def asn_buckets(asn: DataFrame, bits: int = ASN_BUCKET_BITS) -> DataFrame:
    """Explode each range into the address buckets it touches."""
    return asn.select(
        "*", F.explode(F.sequence(F.shiftright("start_int", bits),
                                  F.shiftright("end_int", bits))).alias("_bucket")
    ).where(F.col("start_int") <= F.col("end_int"))


def _fits_broadcast(asn: DataFrame, keep: tuple[str, ...], bits: int) -> bool:
    """Whether the bucket table is small, told without building it."""
    buckets = F.shiftright("end_int", bits) - F.shiftright("start_int", bits) + 1
    chars = sum((F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) for c in keep), F.lit(0))
    size = (asn.where("start_int <= end_int")
            .agg(F.sum(buckets).alias("rows"), F.sum(buckets * chars).alias("chars")).first())
    return (size["rows"] or 0) <= ASN_BROADCAST_ROWS and (size["chars"] or 0) <= ASN_BROADCAST_CHARS


def join_asn_range(df: DataFrame, asn: DataFrame, ip_col: str = "ip_int",
                   keep: tuple[str, ...] = ("isp", "isp_country"),
                   bits: int = ASN_BUCKET_BITS) -> DataFrame:
    """Range join on ``start_int <= ip <= end_int`` (both ends inclusive).

    One output row per containing range; no match or a NULL address gives
    one row with NULL range columns.  Small range tables are exploded into /16
    buckets and broadcast, so the join is an equi-join on the bucket plus the range
    test; others go through :func:`join_ranges_by_block`."""
    if not _fits_broadcast(asn, keep, bits):
        return join_ranges_by_block(df, asn, ip_col, keep)
    b = F.broadcast(asn_buckets(asn, bits).select("_bucket", F.col("start_int").alias("_start"),
                                                  F.col("end_int").alias("_end"), *keep))
    left = df.withColumn("_ip_bucket", F.shiftright(F.col(ip_col), bits))
    cond = ((left["_ip_bucket"] == b["_bucket"])
            & (left[ip_col] >= b["_start"]) & (left[ip_col] <= b["_end"]))
    return left.join(b, cond, "left").drop("_ip_bucket", "_bucket", "_start", "_end")


def aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Cut each IPv4 range into the fewest aligned blocks: ``_level`` (a block
    holds 2^level addresses) and ``_block`` (its number).  A range has at most two
    blocks a level, and the range of all addresses is a single one."""
    def at(level: Column) -> Column:
        size = F.pow(F.lit(2), level).cast("long")
        first = F.floor((F.col("start_int") + size - 1) / size)
        after = F.floor((F.col("end_int") + 1) / size)
        block = lambda number: F.struct(level.alias("_level"), number.cast("long").alias("_block"))
        return F.array(F.when((first < after) & (first % 2 == 1), block(first)),
                       F.when((first < after) & (after % 2 == 1), block(after - 1)))

    blocks = F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(32)), at)))
    return ranges.where("start_int <= end_int").select("*", F.explode(blocks).alias("_at")).select("*", "_at.*").drop("_at")


def join_ranges_by_block(df: DataFrame, asn: DataFrame, ip_col: str = "ip_int",
                         keep: tuple[str, ...] = ("isp", "isp_country")) -> DataFrame:
    """The join of :func:`join_asn_range` for range tables of any size.

    Each distinct address looks up the block that holds it on every level in use
    (33 at most), and its ranges then go back to all rows with that address.  Wide
    blocks and common addresses are joined in place as hot keys, and rows without an
    address are spread over all tasks."""
    blocks = (aligned_blocks(asn.select(*dict.fromkeys(("start_int", "end_int", *keep))))
              .groupBy("_level", "_block").agg(F.collect_list(F.struct(*keep)).alias("_ranges"))
              .select(F.struct("_level", "_block").alias("_key"), "_ranges"))
    levels = sorted(r[0] for r in blocks.select("_key._level").distinct().collect())
    # A row without an address gets one of many negative numbers, which no range holds.
    spread = F.coalesce(F.col(ip_col).cast("long"), -1 - F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)))
    left = df.withColumn("_ip", spread)
    keys = F.array(*[F.struct(F.lit(k).alias("_level"), F.shiftright("_ip", k).alias("_block")) for k in levels])
    asked = left.where("_ip >= 0").select("_ip").distinct()
    asked = asked.select("_ip", F.explode(keys).alias("_key")) if levels else asked.select("_ip", F.lit(None).alias("_key")).limit(0)
    found = (hot_key_join(asked, blocks, "_key").groupBy("_ip")
             .agg(F.flatten(F.collect_list("_ranges")).alias("_ranges")))
    out = hot_key_join(left, found, "_ip", "left").select(*df.columns, F.explode_outer("_ranges").alias("_range"))
    return out.select(*df.columns, *[F.col("_range")[c].alias(c) for c in keep])


def join_create_date(df: DataFrame, create_date: DataFrame) -> DataFrame:
    """Add ``create_date`` from a one-row-per-domain lookup.  Both sides can
    be as large as the feed, so this is a shuffled join on ``domain``."""
    c = create_date.select(F.col("domain").alias("_cd"), "create_date")
    return df.join(c, df["domain"] == c["_cd"], "left").drop("_cd")


def nulls_last_key(*cols: str) -> Column:
    """Struct that sorts rows by ``cols`` ascending with NULLs last."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def one_per_suffix(mx_suffix: DataFrame) -> DataFrame:
    """One override row per suffix: the smallest by ``(mx_status_flag, mbp,
    type, country)``, NULLs last."""
    vals = ["mx_status_flag", "mbp", "type", "country"]
    return (mx_suffix.groupBy("suffix")
            .agg(F.min_by(F.struct(*vals), nulls_last_key(*vals)).alias("v"))
            .select("suffix", *[F.col("v." + c).alias(c) for c in vals]))


def override_by_mx_suffix(df: DataFrame, mx_suffix: DataFrame) -> DataFrame:
    """Where ``mx_suffix`` has a row for the row's ``mx_suffix``, replace
    ``mx_status_flag``, ``mbp``, ``type`` and ``country`` by that row's
    values, NULLs included."""
    vals = ["mx_status_flag", "mbp", "type", "country"]
    s = one_per_suffix(mx_suffix).select(
        F.col("suffix").alias("_sfx"), *[F.col(c).alias("_o_" + c) for c in vals])
    out = df.join(s, df["mx_suffix"] == s["_sfx"], "left")
    matched = F.col("_sfx").isNotNull()
    return out.select(*[F.when(matched, F.col("_o_" + c)).otherwise(F.col(c)).alias(c) if c in vals
                        else F.col(c) for c in df.columns])


def longest_tld_match(suffixes: DataFrame, tld_lookup: DataFrame, col: str = "suffix") -> DataFrame:
    """For each distinct ``col`` value, the ``tld_lookup`` row with the
    longest ``tld1`` that equals it or ends it after a '.'; ties on
    ``tld1`` go to the smallest ``(tld_country, tld_manager)``, NULLs last.
    No candidate gives NULLs."""
    s = suffixes.select(F.col(col).alias("suffix")).where(F.col("suffix").isNotNull()).distinct()
    labels = F.split("suffix", r"\.", -1)
    n = F.size(labels)
    tails = s.select("suffix", F.explode(F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."))).alias("tail"))
    t = tld_lookup.select("tld1", "tld_country", "tld_manager")
    # Longest tld1 first; among equal tld1 the smallest values, NULLs last.
    best = (tails.join(t, tails["tail"] == t["tld1"])
            .groupBy("suffix")
            .agg(F.min_by(F.struct("tld1", "tld_country", "tld_manager"),
                          F.struct((-F.length("tld1")).alias("neg_len"),
                                   nulls_last_key("tld_country", "tld_manager").alias("k")))
                 .alias("m")))
    return (s.join(best, "suffix", "left")
            .select("suffix", "m.tld1", "m.tld_country", "m.tld_manager"))


# A join key is hot from this many rows, or a ten-thousandth of all rows if that
# is more, so there are never more than 10,000 hot keys.
HOT_KEY_ROWS = 1_000_000
HOT_KEYS_MAX = 10_000


def hot_keys(big: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame | None:
    """Keys holding at least ``hot_rows`` rows of ``big``, and at least one row
    in ``HOT_KEYS_MAX`` (a map-side combined count); None without any."""
    per_key = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= hot_rows)
    large = per_key.agg(F.count(F.lit(1)).alias("keys")).first()["keys"]
    if not large:
        return None
    if large > HOT_KEYS_MAX:
        per_key = per_key.where(F.col("_n") >= big.count() / HOT_KEYS_MAX)
    return per_key.select(key)


def hot_key_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                 hot_rows: int = HOT_KEY_ROWS,
                 hot: DataFrame | None | bool = False) -> DataFrame:
    """Join ``big`` (many rows per key, possibly skewed) to ``small`` (at
    most one row per key) without sending a hot key's rows to one task.

    Keys holding at least ``hot_rows`` rows of ``big`` are found with a
    map-side-combined count; there are at most ``HOT_KEYS_MAX`` of them.  Their
    rows join a broadcast of just their ``small`` rows, in place; all other
    rows take the ordinary shuffled join.  ``how`` is 'inner' or 'left'.
    A caller joining the same ``big`` keys repeatedly passes ``hot`` from
    :func:`hot_keys` once (None meaning no hot keys)."""
    if hot is False:
        hot = hot_keys(big, key, hot_rows)
    if hot is None:
        return big.join(small, key, how)
    tagged = big.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    hot_small = F.broadcast(small.join(F.broadcast(hot), key, "left_semi"))
    hot_part = tagged.where(F.col("_hot").isNotNull()).drop("_hot").join(hot_small, key, how)
    cold_part = tagged.where(F.col("_hot").isNull()).drop("_hot").join(small, key, how)
    return hot_part.unionByName(cold_part)
