"""Text normalisation expressions: trimming, emails, bearer tokens, slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign-up email rule: one or more characters that are neither '@' nor white
# space, '@', the same again, '.', the same again, and nothing else.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim``
    only removes the space character and leaves tabs and newlines)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def blank(c: Column | str) -> Column:
    """NULL, empty or only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def normalize_email(c: Column | str) -> Column:
    return F.lower(strip_ws(c))


def valid_email(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def bearer_token(header: Column | str) -> Column:
    """The token of an Authorization header: surrounding white space trimmed,
    then a leading ``Bearer`` in any case and the spaces after it removed.
    A header without the prefix is the token itself."""
    return F.regexp_replace(strip_ws(header), r"(?i)^bearer\s*", "")


def slug(c: Column | str) -> Column:
    """Lower-case, every character that is not a Unicode letter or digit
    becomes '-', runs are kept, dashes at both ends are stripped."""
    dashed = F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N}]", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes."""
    return F.sha2(_col(c), 256)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole minutes, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, floored (exact for negatives too)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def spread_missing_key(key: Column | str, row_id: Column | str) -> Column:
    """A join key for the probe side of a left join that sends rows without
    a key (NULL or empty) to many partitions instead of one.

    Such rows can match nothing, so replacing their key with a per-row value
    that no real key can equal (it starts with a NUL character) leaves the
    join result unchanged while removing the hot NULL partition.
    """
    k = _col(key)
    spread = F.concat(F.lit("\u0000"), _col(row_id).cast("string"))
    return F.when(F.coalesce(k == F.lit(""), F.lit(True)), spread).otherwise(k)
