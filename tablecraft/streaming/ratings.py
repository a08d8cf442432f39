"""A table of current ratings that follows the stream of rating events.

The table is a folder. Each batch adds the latest rating of every key it holds,
as ``batch=<id>``; now and then all rows so far are merged into ``merged=<id>``.
Merging keeps the latest row of a key, so it doesn't matter in which order rows
arrive or how often, and a batch that is run again leaves the table as it was.
A batch costs its own size, not that of the table; readers merge what came
since the last merged folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans.ratings import current_ratings
from tablecraft.sources.tables import SCHEMAS
from tablecraft.streaming.posts import batch_writer, committed, path_exists, run_available


def read_current_ratings(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The table's rows, one for each user and movie; ``upto`` names the last batch to count."""
    seen = lambda kind: [i for i in committed(spark, table, kind) if upto is None or i <= upto]
    merged = seen("merged")[-1:]
    folders = [f"{table}/merged={i:010d}" for i in merged] + [f"{table}/batch={i:010d}" for i in seen("batch") if not merged or i > merged[0]]
    if not folders:
        return spark.createDataFrame([], SCHEMAS["ratings"])
    return current_ratings(spark.read.schema(SCHEMAS["ratings"]).parquet(*folders))


def update_current_ratings(
    spark: SparkSession, source_dir: str, table: str, checkpoint_dir: str, table_glob: str = "ratings.parquet", merge_every: int = 8, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the folder ``table`` up to date with the ratings that arrived since the last run.

    ``table_glob`` names the files, or folders of files, in ``source_dir`` to
    follow. Every ``merge_every`` batches the table is merged, which bounds what
    a reader has to merge. Old folders stay, so that readers under way can end.
    """
    add = batch_writer(table)

    def update(batch: DataFrame, batch_id: int) -> None:
        add(current_ratings(batch), batch_id)
        target = f"{table}/merged={batch_id:010d}"
        if (batch_id + 1) % merge_every == 0 and not path_exists(spark, f"{target}/_SUCCESS"):
            read_current_ratings(spark, table, batch_id).write.mode("overwrite").parquet(target)

    reader = spark.readStream.schema(SCHEMAS["ratings"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(f"{source_dir.rstrip('/')}/{{{table_glob}}}")
    run_available(events.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir))
    return read_current_ratings(spark, table)
