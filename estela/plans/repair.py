"""Repair of a replica that lost messages, against the table it copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.operators import compare
from estela.operators import current_state as cs
from estela.operators.ranking import dense_rank_within
from estela.session import new_run_folder, utc_job
from estela.sources.tables import stage
from estela.specs import TableSpec

CHANGE_NAMES = {"insert": "insertar", "delete": "borrar", "update": "actualizar"}


def replica_differences(source: DataFrame, log: DataFrame, spec: TableSpec) -> DataFrame:
    """Every id on which the replica's current view differs from its source table.

    Only logs of key ranges whose digests differ are resolved again and compared by row.
    """
    columns = [c for c in spec.column_names if c != "id"]
    suspects = compare.differing_ranges(source, cs.current_view(log), "id", columns)
    suspects = stage(suspects, new_run_folder(log.sparkSession, "suspect_ranges"))
    replica = cs.current_view(compare.in_ranges(log, "id", suspects))
    return compare.row_differences(compare.in_ranges(source, "id", suspects), replica, "id", columns)


def corrections(differences: DataFrame, log: DataFrame, spec: TableSpec, homes: DataFrame | None = None) -> DataFrame:
    """One change row per difference, to be appended to the replica's log.

    A key stays in the partition it has in the log. Keys that the log has
    never seen go where ``homes`` (``id``, ``log_partition``) says, by default
    where their hash falls. Offsets follow the highest one of the partition.
    """
    known = log.join(differences.select("id"), "id", "left_semi").groupBy("id").agg(F.max("log_partition").alias("__known"))
    tops = stage(log.groupBy("log_partition").agg(F.max("log_offset").alias("__top")), new_run_folder(log.sparkSession, "log_tops"))
    partitions = tops.agg(F.coalesce(F.max("log_partition"), F.lit(0)) + 1).first()[0]
    placed = differences.join(known, "id", "left")
    home = F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int")
    if homes is not None:
        placed = placed.join(homes.select("id", F.col("log_partition").alias("__home")), "id", "left")
        home = F.coalesce("__home", home)
    image = F.when(F.col("change") == "delete", F.col("replica")).otherwise(F.col("source"))
    placed = placed.select(
        "id", image.alias("__image"), (F.col("change") == "delete").cast("tinyint").alias("deleted"), F.coalesce("__known", home).alias("log_partition")
    )
    numbered = dense_rank_within(placed, ["id"], ["log_partition"], name="__n")
    # One row per topic partition.
    return numbered.join(F.broadcast(tops), "log_partition", "left").select(
        *[F.col("id") if c == "id" else F.col(f"__image.{c}").alias(c) for c in spec.column_names],
        "deleted",
        "log_partition",
        (F.coalesce("__top", F.lit(-1)) + 1 + F.col("__n")).cast("long").alias("log_offset"),
    )


@utc_job
def repair_replica(
    spark: SparkSession, source: DataFrame, log_folder: str, spec: TableSpec, homes: DataFrame | None = None
) -> DataFrame:
    """Report every difference between ``source`` and the replica, and append what makes them equal.

    Returns ``(id, cambio, columnas)``. A second run finds nothing. Under the
    log's own rule a deleted id never comes back, so a live source row whose
    delete the log has seen is reported on every run.
    """
    log = spark.read.schema(spec.log_schema).parquet(log_folder)
    folder = new_run_folder(spark, "repair")
    found = stage(replica_differences(source, log, spec), f"{folder}/differences")
    changes = stage(corrections(found, log, spec, homes), f"{folder}/corrections")
    changes.select(*spec.log_columns).write.mode("append").parquet(log_folder)
    names = F.create_map(*[F.lit(text) for pair in CHANGE_NAMES.items() for text in pair])
    return found.select("id", names[F.col("change")].alias("cambio"), F.col("columns").alias("columnas"))
