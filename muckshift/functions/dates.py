"""Legacy date and time text read into zone-free dates and timestamps.

Legacy tables hold times as text in mixed shapes. The rules:

* a timestamp is ``yyyy-MM-dd HH:mm:ss``, or a date alone (midnight); a
  trailing fraction of a second is ignored, so values compare in whole
  seconds; anything else, blank or impossible gives NULL;
* a date is the leading ``yyyy-M-d`` part of the text (one- or two-digit
  month and day), trailing text ignored; dotted or slashed shapes give NULL.

Parsing goes through ``try_cast`` to ``timestamp_ntz`` / ``date`` after a
regular-expression guard, so no value ever raises and no session time zone
shifts a value (a daylight-saving gap cannot move 02:30 to 03:30).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2})(?: (\d{2}:\d{2}:\d{2})(?:\.\d+)?)?\z"
TIMESTAMP_TEXT_STRICT = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})(?:\.\d+)?\z"
DATE_PREFIX = r"^(\d{4})-(\d{1,2})-(\d{1,2})"


def parse_timestamp(text: Column, date_only_allowed: bool = True) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (or a date alone, as midnight) as
    ``timestamp_ntz``, truncated to whole seconds; NULL when unreadable."""
    pattern = TIMESTAMP_TEXT if date_only_allowed else TIMESTAMP_TEXT_STRICT
    day = F.regexp_extract(text, pattern, 1)
    clock = F.regexp_extract(text, pattern, 2)
    normalized = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(text.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """The leading ``yyyy-M-d`` of ``text`` as a date; NULL when absent or impossible."""
    year = F.regexp_extract(text, DATE_PREFIX, 1)
    month = F.regexp_extract(text, DATE_PREFIX, 2)
    day = F.regexp_extract(text, DATE_PREFIX, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(DATE_PREFIX), iso.try_cast("date"))


def shift_years(text: Column, years: Column) -> Column:
    """Licence expiry: split the start text on ``-`` or ``.``, add ``years`` to
    the year and read the result as a date. 29 February in a common year and
    unreadable text give NULL."""
    parts = F.split(text, r"[-.]")
    year = F.get(parts, 0)
    ok = year.rlike(r"^\d{1,4}\z") & (F.size(parts) >= 3)
    rebuilt = F.concat_ws("-", (year.try_cast("int") + years).cast("string"),
                          F.get(parts, 1), F.get(parts, 2))
    return F.when(ok, parse_date(rebuilt))
