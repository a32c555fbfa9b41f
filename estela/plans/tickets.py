"""Jobs on the life of support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estela.operators import current_state as cs
from estela.operators.history import value_periods
from estela.plans.replica import CURRENT_TICKETS_SQL
from estela.plans.streams import FEED, INGEST_TICKETS_SQL
from estela.session import utc_job
from estela.sources import topics
from estela.sources.tables import read_log, read_table
from estela.specs import TICKETS


@utc_job
def ticket_status_history(spark: SparkSession, tables: str) -> DataFrame:
    """How long each ticket stayed in each status, by the broker time of its changes.

    Redelivered messages need no pass of their own: they sort next to their
    first delivery and hold the same status.
    """
    feed = read_table(spark, tables, FEED).where(F.col("topic") == TICKETS.topic)
    changes = topics.log_rows(topics.decode_feed(feed, [TICKETS]), TICKETS, "timestamp")
    periods = value_periods(changes, "id", "estatus", "timestamp", ["log_offset", "timestamp"])
    micros = F.unix_micros("until") - F.unix_micros("since")
    return periods.select(
        "id",
        F.col("period").alias("orden"),
        "estatus",
        F.col("since").alias("desde"),
        F.col("until").alias("hasta"),
        (micros / F.lit(3_600_000_000.0)).alias("horas"),
    )


def daily_backlog(tickets: DataFrame) -> DataFrame:
    """Tickets opened, closed and pending by day and priority, on days when one opens or closes.

    A ticket closed before it opened closes on its opening day; tickets without
    an opening time are left out. The running total sees one row per day and
    priority, however many tickets there are.
    """
    opened, closed = F.col("fecha_apertura"), F.col("fecha_cierre")
    move = lambda at, opens: F.struct(F.to_date(at).alias("fecha"), F.lit(opens).alias("opens"))
    ends = F.when(closed.isNotNull(), F.greatest(opened, closed))
    moves = tickets.where(opened.isNotNull()).select("prioridad", F.inline(F.array(move(opened, True), move(ends, False))))
    days = moves.where(F.col("fecha").isNotNull()).groupBy("fecha", "prioridad").agg(
        F.count_if("opens").alias("abiertos"), F.count_if(~F.col("opens")).alias("cerrados")
    )
    so_far = Window.partitionBy("prioridad").orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("pendientes", F.sum(F.col("abiertos") - F.col("cerrados")).over(so_far))


@utc_job
def ticket_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Whether support keeps up: the backlog of live tickets by day and priority."""
    columns = ["prioridad", "fecha_apertura", "fecha_cierre"]
    return daily_backlog(cs.current_view(read_log(spark, tables, TICKETS), columns=columns))


# Reference SQL (DuckDB dialect, tables registered as views by name): runs of
# equal status by the difference of two numberings.
TICKET_STATUS_HISTORY_SQL = f"""
WITH sent AS (
    SELECT "partition" AS log_partition, "offset" AS log_offset, MIN("timestamp") AS sent_at
    FROM change_messages WHERE topic = '{TICKETS.topic}' GROUP BY 1, 2),
changes AS (SELECT id, estatus, deleted, log_offset, sent_at FROM ({INGEST_TICKETS_SQL}) c JOIN sent USING (log_partition, log_offset)),
ends AS (SELECT id, MIN(log_offset) AS gone, MIN_BY(sent_at, log_offset) AS gone_at FROM changes WHERE deleted = 1 GROUP BY id),
live AS (SELECT c.*, gone_at FROM changes c LEFT JOIN ends USING (id) WHERE gone IS NULL OR log_offset < gone),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_offset)
        - row_number() OVER (PARTITION BY id, estatus ORDER BY log_offset) AS island FROM live),
periods AS (
    SELECT id, estatus, MIN(log_offset) AS first, MIN_BY(sent_at, log_offset) AS desde, ANY_VALUE(gone_at) AS gone_at
    FROM numbered GROUP BY id, estatus, island),
closed AS (
    SELECT *, row_number() OVER w AS orden, COALESCE(lead(desde) OVER w, gone_at) AS hasta
    FROM periods WINDOW w AS (PARTITION BY id ORDER BY first))
SELECT id, CAST(orden AS INTEGER) AS orden, estatus, desde, hasta, (epoch_us(hasta) - epoch_us(desde)) / 3600000000.0 AS horas
FROM closed"""

# Counts the pending tickets of each day anew instead of adding up.
TICKET_BACKLOG_SQL = f"""
WITH t AS (
    SELECT prioridad, CAST(fecha_apertura AS DATE) AS opened,
        CAST(CASE WHEN fecha_cierre < fecha_apertura THEN fecha_apertura ELSE fecha_cierre END AS DATE) AS closed
    FROM ({CURRENT_TICKETS_SQL}) v WHERE fecha_apertura IS NOT NULL),
days AS (SELECT opened AS fecha, prioridad FROM t UNION SELECT closed, prioridad FROM t WHERE closed IS NOT NULL)
SELECT d.fecha, d.prioridad, COUNT(*) FILTER (WHERE opened = d.fecha) AS abiertos,
    COUNT(*) FILTER (WHERE closed = d.fecha) AS cerrados,
    COUNT(*) FILTER (WHERE closed IS NULL OR closed > d.fecha) AS pendientes
FROM days d JOIN t ON t.prioridad IS NOT DISTINCT FROM d.prioridad AND t.opened <= d.fecha
GROUP BY d.fecha, d.prioridad"""
