"""Count keys: one text key space for user, global and window counts.

The click counter publishes three kinds of count under one key space: a
user's all-time count under the user id, the all-time total under
``global``, and a user's count in a one-minute window under
``<user>-window-<startMs>-<endMs>`` (epoch milliseconds).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GLOBAL_KEY = "global"
WINDOW_INFIX = "-window-"
# A window key ends in the infix followed by two epoch-millisecond numbers.
WINDOW_KEY_PATTERN = r"^(.*)-window-([0-9]+)-([0-9]+)\z"

# The last millisecond of the year 9999.
MAX_MILLIS = 253_402_300_799_999

KIND_USER = "user"
KIND_GLOBAL = "global"
KIND_WINDOW = "window"


def window_key(user: Column, start: Column, end: Column) -> Column:
    """``<user>-window-<startMs>-<endMs>`` for a window [start, end)."""
    return F.concat(
        user,
        F.lit(WINDOW_INFIX),
        F.unix_millis(start).cast("string"),
        F.lit("-"),
        F.unix_millis(end).cast("string"),
    )


def key_kind(key: Column) -> Column:
    """``global`` for exactly 'global', ``window`` for a window key, else ``user``."""
    return (
        F.when(key == F.lit(GLOBAL_KEY), F.lit(KIND_GLOBAL))
        .when(key.rlike(r"(?s)" + WINDOW_KEY_PATTERN), F.lit(KIND_WINDOW))
        .otherwise(F.lit(KIND_USER))
    )


def _time(digits: Column) -> Column:
    """Epoch milliseconds as a timestamp, null beyond the range of timestamps."""
    millis = digits.try_cast("long")
    return F.timestamp_millis(F.when(millis <= MAX_MILLIS, millis))


def window_key_parts(key: Column) -> tuple[Column, Column, Column]:
    """(user text, window start, window end) of a window key; text before the last infix.

    Only the short text of the bounds is matched, as keys are many and matching costs by length.
    """
    bounds = F.substring_index(key, "-", -2)
    tail = F.concat(F.lit(WINDOW_INFIX), bounds)
    found = key.endswith(tail) & bounds.rlike(r"^[0-9]+-[0-9]+\z")
    user = F.when(~found, F.lit("")).otherwise(F.left(key, F.length(key) - F.length(tail)))
    start = _time(F.when(found, F.substring_index(bounds, "-", 1)))
    end = _time(F.when(found, F.substring_index(bounds, "-", -1)))
    return user, start, end
