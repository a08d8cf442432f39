"""A saved spam filter that classifies messages as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.models import positive_probability
from tablecraft.plans.messages import save_spam_filter, with_content_tokens
from tablecraft.session import work_dir
from tablecraft.sources.tables import SCHEMAS
from tablecraft.streaming.posts import run_append


def classified(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """The chance that each message is spam and the label that follows; both null without a body.

    Works on a table and on a stream. Only the body counts.
    """
    tokens = with_content_tokens(messages).select("message_id", "body", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"))
    known = F.col("body").isNotNull()
    spam = positive_probability()
    return model.transform(tokens).select(
        "message_id", F.when(known, spam).alias("spam_probability"), F.when(known, F.when(spam > 0.5, "spam").otherwise("ham")).alias("predicted_label")
    )


def classify_arrivals(
    spark: SparkSession, source_dir: str, model_path: str, sink_dir: str, checkpoint_dir: str, table_glob: str = "messages.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Classify the messages that arrived since the last run with the model saved at
    ``model_path``, append them to ``sink_dir`` exactly once, and return all so far."""
    reader = spark.readStream.schema(SCHEMAS["messages"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arrivals = reader.parquet(f"{source_dir.rstrip('/')}/{{{table_glob}}}")
    run_append(classified(arrivals, PipelineModel.load(model_path)), sink_dir, checkpoint_dir)
    return spark.read.schema("message_id BIGINT, spam_probability DOUBLE, predicted_label STRING").parquet(sink_dir)


def stream_spam_filter(spark: SparkSession, base_dir: str, iterations: int = 200) -> DataFrame:
    """Train the spam filter once, save it, and classify the stream of messages with the saved model."""
    base = work_dir(spark, "spam-filter")
    save_spam_filter(spark, base_dir, f"{base}/model", iterations=iterations)
    return classify_arrivals(spark, base_dir, f"{base}/model", f"{base}/classified", f"{base}/checkpoint")
