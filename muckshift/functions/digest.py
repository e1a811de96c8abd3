"""Password digests converted to the new salted format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reorder_digest(digest: Column) -> Column:
    """Reorder a 32-character digest's 8-character blocks ABCD to CABD.

    Characters and case are unchanged; NULL, or text that is not exactly 32
    characters long, gives NULL.
    """
    blocks = [F.substring(digest, start, 8) for start in (17, 1, 9, 25)]
    return F.when(F.length(digest) == 32, F.concat(*blocks))


def salted_password(digest: Column, salt: Column) -> Column:
    """Lower-case hex MD5 of the reordered digest followed by the salt."""
    reordered = reorder_digest(digest)
    return F.when(reordered.isNotNull(), F.md5(F.concat(reordered, salt)))


def random_salt() -> Column:
    """Six hex digits drawn per row, the new platform's salt format."""
    return F.substring(F.md5(F.rand().cast("string")), 1, 6)
