"""IPv4 text to integer, built from native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
# Four decimal octets 0-255 without sign, spaces or leading zeros.
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_to_int(c) -> Column:
    """Unsigned 32-bit value of the first address in ``c``.

    Only the text before the first ',' counts (answer lists are
    ``', '``-joined).  Anything that is not a strict dotted quad gives
    NULL."""
    first = F.substring_index(_col(c), ",", 1)
    value = F.aggregate(
        F.split(first, r"\."), F.lit(0).cast("bigint"),
        lambda acc, octet: acc * 256 + octet.try_cast("bigint"))
    return F.when(first.rlike(IPV4_PATTERN), value)
