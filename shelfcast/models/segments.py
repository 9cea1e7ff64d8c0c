"""Customer segmentation by clustering rather than fixed quintiles."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.customers import RFM_COLUMNS
from shelfcast.operators.ranking import rank_top_n
from shelfcast.runtime import materialize


def rfm_clusters(
    measures: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster ``customer_measures`` with k-means and number the segments by ascending mean spend.

    The measures are heavy-tailed and in different units, so they are log-transformed and standardised first.
    Fewer segments are returned if there are fewer than ``num_segments`` distinct customers.
    """
    customers = materialize(
        measures.select(*RFM_COLUMNS).withColumn(
            "recency_days", F.greatest("recency_days", F.lit(0))
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(1))

    log_features = {
        f"log_{name}": F.log1p(name) for name in RFM_COLUMNS if name != "customer_id"
    }
    features = customers.withColumns(log_features)
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=40,
            tol=0.01,
            solver="row",
            predictionCol="cluster",
        ),
    ]
    clustered = (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*RFM_COLUMNS, "cluster")
    )

    cluster_spend = clustered.groupBy("cluster").agg(
        F.avg("monetary").alias("mean_spend")
    )
    cluster_ranks = rank_top_n(cluster_spend, ["mean_spend", "cluster"], num_segments)
    return clustered.join(F.broadcast(cluster_ranks), "cluster").select(
        *RFM_COLUMNS, F.col("rnk").alias("segment")
    )
