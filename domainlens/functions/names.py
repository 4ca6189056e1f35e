"""Column expressions over domain names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a lookup name may keep: ASCII letters, digits, dot and hyphen.
NAME_DROP_PATTERN = r"[^a-zA-Z0-9.\-]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_dots(c) -> Column:
    """Remove every '.' at the very end of the text (a trailing space or
    other character protects them)."""
    return F.regexp_replace(_col(c), r"\.+\z", "")


def normalize_name(c) -> Column:
    """Lookup name of a raw listed domain: trailing dots removed, then every
    character outside ``[a-zA-Z0-9.-]`` deleted (no IDNA encoding), then
    lower-cased.  NULL stays NULL; the result may be ''."""
    return F.lower(F.regexp_replace(strip_trailing_dots(c), NAME_DROP_PATTERN, ""))


def usable_name(c) -> Column:
    """True for a name that can be looked up: neither NULL nor empty."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def last_label(c) -> Column:
    """Text after the last '.', or the whole text when it has no dot."""
    return F.substring_index(_col(c), ".", -1)


def host_of_entry(c) -> Column:
    """Host of a threat-list entry: lower-cased, cut before the first '/',
    trailing dots removed."""
    return strip_trailing_dots(F.substring_index(F.lower(_col(c)), "/", 1))


def exchanger_host(rdata) -> Column:
    """Host part of an MX record ``'<preference> <host>'``, lower-cased with
    trailing dots removed; the null exchanger ``'0 .'`` gives ''."""
    host = F.regexp_extract(_col(rdata), r"^\S*\s+(.*)$", 1)
    return strip_trailing_dots(F.lower(host))
