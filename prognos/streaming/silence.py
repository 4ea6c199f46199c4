"""Alerts for forecast feeds that have gone quiet, raised by a timer rather than by a row."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from prognos.functions import periods as P
from prognos.streaming.table import VersionedTable

SILENCE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("feed", "restaurant")] + [
    T.StructField(n, T.TimestampNTZType()) for n in ("quiet_since", "alert_at", "resumed_at")])

#: A nightly feed may come up to two hours later than the night before.
NIGHTLY = dt.timedelta(hours=26)

def with_times(spells: np.ndarray, times: np.ndarray, longest: int) -> np.ndarray:
    """``spells`` (first and last time of each stretch without a silence, ascending) with further times taken in.

    A time within ``longest`` of a spell extends it, and may join it to the next one. The result doesn't depend on the
    order in which times arrive, and has one row more than there were silences.
    """
    both = np.concatenate([spells, np.column_stack([times, times])])
    both = both[np.argsort(both[:, 0], kind="stable")]
    ends = np.maximum.accumulate(both[:, 1])
    starts = np.flatnonzero(np.append(True, both[1:, 0] > ends[:-1] + longest))
    return np.column_stack([both[starts, 0], ends[np.append(starts[1:], len(both)) - 1]])


def _silences(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, longest: dt.timedelta,
              until: dt.datetime | None) -> Iterator[pd.DataFrame]:
    """All silences of one feed and site whenever they change; a row without times says that there are none any more."""
    stored, told = state.get if state.exists else (b"", b"")
    spells = np.frombuffer(stored, np.int64).reshape(-1, 2)
    limit = int(longest.total_seconds() * 1_000_000)
    for batch in batches:
        if len(batch):
            spells = with_times(spells, batch["created_at"].to_numpy("datetime64[us]").astype(np.int64), limit)
    now = int(np.datetime64(until or dt.datetime.now(), "us").astype(np.int64))
    due = spells[:, 1] + limit <= now
    quiet, resumed = spells[due, 1], np.append(spells[1:, 0], np.iinfo(np.int64).min)[due]  # the smallest integer is NaT
    found = np.column_stack([quiet, quiet + limit, resumed])
    if found.tobytes() != told:
        rows = found if len(found) else np.full((1, 3), np.iinfo(np.int64).min)
        times = {name: rows[:, i].astype("datetime64[us]") for i, name in enumerate(SILENCE_SCHEMA.names[2:])}
        yield pd.DataFrame({"feed": key[0], "restaurant": key[1], **times})
    state.update((spells.tobytes(), found.tobytes()))
    if until is None and not due[-1]:
        state.setTimeoutDuration(max(1, (int(spells[-1, 1]) + limit - now) // 1000 + 1))


def silent_feed_alerts(feeds: Mapping[str, DataFrame], table: VersionedTable, checkpoint: str, longest: dt.timedelta = NIGHTLY,
                       every: str = "1 minute", until: dt.datetime | None = None) -> StreamingQuery:
    """Keep ``table`` at the silences of every feed and site: stretches of over ``longest`` without a new version.

    The state of a site is one pair of times per stretch between silences. A timer, set to the moment at which the site
    would be overdue, raises the alert although no row arrives. A row that comes late corrects the earlier alerts, since the
    site's silences then replace the stored ones. After a restart, the checkpoint goes on with the same state and timers,
    and a batch that is repeated writes the same rows.

    The machines' clocks must show the feeds' own time. With ``until``, the clock stands still at that moment instead: later
    versions are left out, there is nothing to wait for, and the query ends once it has read all rows. A checkpoint belongs
    to one of the two ways of running.
    """
    known = F.col("restaurant").isNotNull() & F.col("created_at").isNotNull()
    if until is not None:
        known &= F.col("created_at") <= P.ts_lit(until)
    parts = [df.where(known).select(F.lit(feed).alias("feed"), "restaurant", "created_at") for feed, df in feeds.items()]
    timers = GroupStateTimeout.ProcessingTimeTimeout if until is None else GroupStateTimeout.NoTimeout
    changes = functools.reduce(DataFrame.unionByName, parts).groupBy("feed", "restaurant").applyInPandasWithState(
        functools.partial(_silences, longest=longest, until=until), SILENCE_SCHEMA, "spells binary, told binary", "update", timers)
    writer = changes.writeStream.option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(processingTime=every) if until is None else writer.trigger(availableNow=True)
    return writer.foreachBatch(lambda changed, batch: table.merge(changed, batch)).start()
