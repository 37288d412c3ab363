"""Score streams of user-business pairs with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.blending import CF_WEIGHT
from starcast.operators.hybrid import HYBRID_SCORES, HybridModel
from starcast.operators.neighborhood import (
    BLEND_RULES,
    STANDALONE_RULES,
    NeighborhoodModel,
    NeighborRules,
)
from starcast.schema import PAIR, PAIR_DDL, to_ddl
from starcast.sources.commits import AppendTable
from starcast.streaming.runner import start_stream


class NeighborhoodScorer:
    """Appends a collaborative-filtering prediction for each incoming pair to `predictions`."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        schema = f"pair_id bigint, {PAIR_DDL}, route string, prediction double"
        self.predictions = AppendTable(spark, f"{path}/predictions", schema)

    def start(
        self,
        pairs: DataFrame,
        model_path: str,
        rules: NeighborRules = STANDALONE_RULES,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start scoring a stream of pairs with a model saved by `NeighborhoodModel.save`."""
        model = NeighborhoodModel.load(pairs.sparkSession, model_path)

        def apply_batch(batch_df: DataFrame, change: str) -> None:
            self.predictions.apply(model.score(batch_df, rules), change)

        return start_stream(
            pairs.select("pair_id", *PAIR), apply_batch, self.path, interval
        )


class HybridScorer:
    """Appends both models' predictions and their blend for each incoming pair to `predictions`."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        schema = f"pair_id bigint, {PAIR_DDL}, {to_ddl(dict.fromkeys(HYBRID_SCORES, 'double'))}"
        self.predictions = AppendTable(spark, f"{path}/predictions", schema)

    def start(
        self,
        pairs: DataFrame,
        model_path: str,
        rules: NeighborRules = BLEND_RULES,
        cf_weight: float = CF_WEIGHT,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start scoring a stream of pairs with the models saved by `HybridModel.save`."""
        model = HybridModel.load(pairs.sparkSession, model_path)

        def apply_batch(batch_df: DataFrame, change: str) -> None:
            self.predictions.apply(model.score(batch_df, rules, cf_weight), change)

        return start_stream(
            pairs.select("pair_id", *PAIR), apply_batch, self.path, interval
        )
