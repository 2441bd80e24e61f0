"""Streaming model inference for scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stakewatch.ml.registry import ModelRegistry
from stakewatch.ml.scoring import score_customers
from stakewatch.operators.lineage import cached
from stakewatch.operators.partitions import BY_MONTH, with_period
from stakewatch.sources.warehouse import Warehouse, rebalance_for_write
from stakewatch.streaming.runner import for_each_batch
from stakewatch.streaming.sinks import unseen

REQUEST_SCORES = "request_scores"


def start_scoring_stream(
    warehouse: Warehouse,
    requests_df: DataFrame,
    every: str | None = None,
    period: str = BY_MONTH,
) -> StreamingQuery:
    """Append one score per request, using the production model loaded when the stream starts.

    Each micro-batch reads the current feature table. A retried request keeps its original
    timestamp, so deduplication scans only that period's partition.
    """
    model = ModelRegistry(warehouse).load()

    def score_requests(df: DataFrame) -> DataFrame:
        return score_customers(warehouse, df, model).selectExpr(
            "request_id",
            "customer_id",
            "risk_score IS NOT NULL AS known",
            "risk_score",
            "prediction",
            period,
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.distinct()) as distinct_df:
            scores_df = score_requests(
                unseen(
                    distinct_df,
                    warehouse.read_partitioned(REQUEST_SCORES),
                    ["request_id"],
                )
            )
            warehouse.append(
                REQUEST_SCORES, rebalance_for_write(scores_df, [period]), [period]
            )

    columns = ("request_id", "customer_id", period)
    stream_df = with_period(requests_df, period, "requested_at").select(*columns)
    warehouse.create(REQUEST_SCORES, score_requests(stream_df), [period])
    return for_each_batch(warehouse, REQUEST_SCORES, stream_df, process_batch, every)
