"""Splitting window keys. All keys are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from streamtally.functions.countkeys import WINDOW_KEY_PATTERN, window_key_parts


def test_window_keys_split_as_their_pattern_says(spark):
    keys = [
        "a-window-0-60000", "a-window-1-2-window-3-4", "-window-5-6", "a\nb-window-7-8", "\u00e9-window-9-10", "a-window-9-99999999999999999999", "a-window-1-2\n",
        "a-window--2", "a-window-1-", "a-window-1-2x", "a-window-+1-2", "window-1-2", "1-2", "a", "", "global", None,
    ]
    user, start, end = window_key_parts(F.col("key"))
    frame = spark.createDataFrame([(key,) for key in keys], "key string")
    got = frame.select("key", user.alias("user"), F.unix_millis(start).alias("start"), F.unix_millis(end).alias("end")).collect()
    for row in got:
        found = row.key is not None and re.search("(?s)" + WINDOW_KEY_PATTERN.replace("\\z", "\\Z"), row.key)
        times = [int(t) if int(t) < 10**14 else None for t in found.groups()[1:]] if found else [None, None]
        assert [row.user, row.start, row.end] == [found[1] if found else row.key and "", *times], row
