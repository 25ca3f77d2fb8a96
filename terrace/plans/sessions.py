"""User sessions in which many denials come before a successful export.

A user's events in one half-hour slot always belong together, so sessions are found between
slots, of which even a service account with a tenth of all events has only 48 a day. An export
is suspicious if it comes after the session's fifth denial, so of each slot's denials the
first five are enough to know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.times import elapsed_us, epoch_us

PAUSE_MINUTES = 30
DENIALS = 5


def sessions_of_slots(events: DataFrame) -> DataFrame:
    """user_id, slot, session_start, session_end and denials (of the session) for each slot with events.

    events also needs slot, event_ts and outcome. A pause of more than half an hour between two
    events begins a new session, midnight or not.
    """
    slots = events.groupBy("user_id", "slot").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
                                                  F.count_if(F.col("outcome") == "deny").alias("denied"))
    order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(order)
    begins = before.isNull() | (elapsed_us(F.col("first"), before) > PAUSE_MINUTES * 60_000_000)
    numbered = slots.withColumn("session_start", F.max(F.when(begins, F.col("first"))).over(order))
    session = Window.partitionBy("user_id", "session_start")
    return numbered.select("user_id", "slot", "session_start", F.max("last").over(session).alias("session_end"),
                           F.sum("denied").over(session).alias("denials"))


def suspicious_sessions(events: DataFrame) -> DataFrame:
    """One row per session with an allowed export after at least five denials at earlier times.

    events: user_id, event_ts, action and outcome, each event once. Returns user_id,
    session_start, session_end, denials (all of the session), exports (the suspicious ones)
    and first_export_at.
    """
    events = (events.select("user_id", "event_ts", "action", "outcome")
              .withColumn("slot", F.floor(epoch_us("event_ts") / (PAUSE_MINUTES * 60_000_000))))
    sessions = sessions_of_slots(events).where(F.col("denials") >= DENIALS)
    place = F.row_number().over(Window.partitionBy("user_id", "slot").orderBy("event_ts"))
    early = events.where("outcome = 'deny'").withColumn("place", place).where(F.col("place") <= DENIALS)
    place = F.row_number().over(Window.partitionBy("user_id", "session_start").orderBy("event_ts"))
    enough = (early.join(sessions, ["user_id", "slot"]).withColumn("place", place).where(F.col("place") == DENIALS)
              .select("user_id", "session_start", F.col("event_ts").alias("denied_at")))
    exports = events.where("action = 'export' AND outcome = 'allow'").select("user_id", "slot", "event_ts")
    return (exports.join(sessions.join(enough, ["user_id", "session_start"]), ["user_id", "slot"])
            .where(F.col("event_ts") > F.col("denied_at"))
            .groupBy("user_id", "session_start", "session_end", "denials")
            .agg(F.count(F.lit(1)).alias("exports"), F.min("event_ts").alias("first_export_at")))
