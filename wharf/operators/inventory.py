"""Storage reports from a file inventory (nightly listings of storage volumes).

The inventory has one row per (volume, rel_path, listing run). A file's current
state is its row of the latest listing; rows equal in volume, rel_path and
listed_at are copies. ``rel_path`` is ``<snapshot>/<dataset>/<file...>``.

Every report here is a grouping with fixed-width aggregation buffers
(``max``, ``max_by`` over timestamps and longs), so Spark runs hash aggregation
with a partial aggregate before each shuffle: a path listed on many nights, or a
snapshot holding a third of all files, is reduced inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.columns import file_name, human_size, path_segment

SOURCE_VOLUME = "/srv/warehouse"
COPY_VOLUME = "/data/warehouse"


def current_files(inventory: DataFrame) -> DataFrame:
    """One row per (volume, rel_path): its row with the greatest ``listed_at``."""
    return inventory.groupBy("volume", "rel_path").agg(
        F.max_by("size_bytes", "listed_at").alias("size_bytes"),
        F.max_by("modified_at", "listed_at").alias("modified_at"),
        F.max("listed_at").alias("listed_at"),
    )


def with_segments(files: DataFrame) -> DataFrame:
    return files.withColumn("snapshot", path_segment(F.col("rel_path"), 0)).withColumn(
        "dataset", path_segment(F.col("rel_path"), 1)
    )


def snapshot_completeness(inventory: DataFrame) -> DataFrame:
    """Per (volume, snapshot, dataset): committed marker, data files and bytes, temp files.

    ``committed``: a ``_SUCCESS`` file directly in the dataset directory.
    ``data_files``/``data_bytes``: files directly in it named ``*.parquet`` and not
    starting with ``.`` or ``_``. ``temp_files``: files at any depth below a
    ``_temporary`` directory of the dataset.
    """
    files = with_segments(current_files(inventory)).where(F.col("dataset").isNotNull())
    parts = F.split(F.col("rel_path"), "/", -1)
    depth = F.size(parts)
    name = file_name(F.col("rel_path"))
    direct = depth == 3
    is_data = direct & name.endswith(".parquet") & ~name.startswith(".") & ~name.startswith("_")
    below_dataset = F.slice(parts, 3, F.greatest(depth - 3, F.lit(1)))
    is_temp = (depth > 3) & F.array_contains(below_dataset, "_temporary")
    return files.groupBy("volume", "snapshot", "dataset").agg(
        F.max(direct & (name == "_SUCCESS")).alias("committed"),
        F.count(F.when(is_data, True)).alias("data_files"),
        F.coalesce(F.sum(F.when(is_data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.count(F.when(is_temp, True)).alias("temp_files"),
    )


def paired_files(
    inventory: DataFrame, source_volume: str = SOURCE_VOLUME, copy_volume: str = COPY_VOLUME
) -> DataFrame:
    """Per rel_path: ``snapshot, rel_path, source_bytes, copy_bytes`` (null where absent).

    One grouping by rel_path takes each volume's latest listing at once, so the
    current state and the pairing cost a single shuffle.
    """
    on_src = F.col("volume") == source_volume
    on_copy = F.col("volume") == copy_volume
    paired = (
        inventory.where(on_src | on_copy)
        .groupBy("rel_path")
        .agg(
            F.max_by("size_bytes", F.when(on_src, F.col("listed_at"))).alias("source_bytes"),
            F.max_by("size_bytes", F.when(on_copy, F.col("listed_at"))).alias("copy_bytes"),
            F.max(on_src).alias("on_source"),
            F.max(on_copy).alias("on_copy"),
        )
    )
    return paired.select(
        path_segment(F.col("rel_path"), 0).alias("snapshot"),
        "rel_path",
        F.when(F.col("on_source"), F.col("source_bytes")).alias("source_bytes"),
        F.when(F.col("on_copy"), F.col("copy_bytes")).alias("copy_bytes"),
    )


def _copy_status() -> F.Column:
    return (
        F.when(F.col("copy_bytes").isNull(), "missing")
        .when(F.col("source_bytes").isNull(), "extra")
        .when(F.col("source_bytes") != F.col("copy_bytes"), "size")
    )


def copy_differences(
    inventory: DataFrame, source_volume: str = SOURCE_VOLUME, copy_volume: str = COPY_VOLUME
) -> DataFrame:
    """Files that differ between source and copy, for snapshots that have a copy.

    ``snapshot, rel_path, source_bytes, copy_bytes, status`` with status ``missing``
    (source only), ``extra`` (copy only) or ``size``. A snapshot counts as copied
    when the copy volume has any file of it. Their names are taken from the listed rows of
    that volume, one row per snapshot; the semi join lets adaptive execution broadcast it only when
    its measured size is small.
    """
    files = paired_files(inventory, source_volume, copy_volume)
    copied = inventory.where(F.col("volume") == copy_volume).select(path_segment(F.col("rel_path"), 0).alias("snapshot")).distinct()
    diffs = files.withColumn("status", _copy_status()).where(F.col("status").isNotNull())
    return diffs.join(copied, "snapshot", "left_semi").select(
        "snapshot", "rel_path", "source_bytes", "copy_bytes", "status"
    )


def cleanup_candidates(
    inventory: DataFrame, source_volume: str = SOURCE_VOLUME, copy_volume: str = COPY_VOLUME
) -> DataFrame:
    """Source snapshots whose copy is complete and identical: ``snapshot, file_count, total_bytes``.

    A snapshot qualifies when it has files on both volumes and every file of it,
    on either volume, exists on both with equal size. The counts are of its files
    on the source volume. This only lists; nothing is deleted.
    """
    files = paired_files(inventory, source_volume, copy_volume)
    differs = F.col("source_bytes").isNull() | F.col("copy_bytes").isNull() | (F.col("source_bytes") != F.col("copy_bytes"))
    per_snapshot = files.groupBy("snapshot").agg(
        F.count(F.col("source_bytes")).alias("file_count"),
        F.coalesce(F.sum("source_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count(F.col("copy_bytes")).alias("copy_files"),
        F.max(differs).alias("any_difference"),
    )
    return per_snapshot.where(
        (F.col("file_count") > 0) & (F.col("copy_files") > 0) & ~F.col("any_difference")
    ).select("snapshot", "file_count", "total_bytes")


def size_report(inventory: DataFrame) -> DataFrame:
    """Per (volume, snapshot): all files, their bytes and a ``du -h`` style size text."""
    files = with_segments(current_files(inventory))
    sized = files.groupBy("volume", "snapshot").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )
    return sized.withColumn("size_text", human_size(F.col("total_bytes")))
