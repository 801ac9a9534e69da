"""Groups of customers found from their spending behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.session import pin

_FEATURES = ["_recency", "_frequency", "_monetary"]


def customer_clusters(metrics: DataFrame, clusters: int = 5, starts: int = 5) -> DataFrame:
    """Cluster number of every customer in ``metrics``, which is :func:`retailbank.operators.rfm.rfm_metrics`.

    Customers are compared by the logarithms of their recency, frequency and
    monetary value, each brought to mean 0 and deviation 1; a feature that is
    the same for all counts as 0.  K-means runs from several starts and the
    tightest result is kept.  Clusters are numbered from 1 by the mean
    monetary feature of their members.  With fewer distinct customers than
    ``clusters`` there are fewer clusters, and none for an empty table.
    """
    logs = pin(
        metrics.select(
            "customer_id",
            "days_since_last_txn",
            "frequency",
            "monetary",
            F.log1p(F.greatest("days_since_last_txn", F.lit(0)).cast("double")).alias("_recency"),
            F.log(F.col("frequency").cast("double")).alias("_frequency"),
            F.log(F.col("monetary").cast("double")).alias("_monetary"),
        )
    )
    output = ["customer_id", "cluster", "days_since_last_txn", "frequency", "monetary"]
    if logs.isEmpty():
        return logs.withColumn("cluster", F.lit(None).cast("int")).select(*output)
    measures = {"mean": F.avg, "deviation": F.stddev_pop, "low": F.min, "high": F.max}
    stats = logs.agg(*[f(c).alias(f"{name}{c}") for c in _FEATURES for name, f in measures.items()]).first()

    def scaled(c: str):
        if stats[f"low{c}"] == stats[f"high{c}"]:
            return F.lit(0.0)
        return (F.col(c) - stats[f"mean{c}"]) / stats[f"deviation{c}"]

    points = VectorAssembler(inputCols=_FEATURES, outputCol="_point").transform(
        logs.withColumns({c: scaled(c) for c in _FEATURES})
    )
    fits = [
        KMeans(k=clusters, featuresCol="_point", predictionCol="_found", seed=seed, maxIter=100).fit(points)
        for seed in range(1, starts + 1)
    ]
    found = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points)
    # One row per cluster.
    means = found.groupBy("_found").agg(F.avg("_monetary").alias("_mean")).collect()
    order = [row["_found"] for row in sorted(means, key=lambda row: row["_mean"])]
    number = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("_found"))
    return found.withColumn("cluster", number.cast("int")).select(*output)
