"""Cluster suppliers by volume, reliability, speed and complaint rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.session import map_concurrently
from waybill.sources.scratch import materialize

# Maps each supplier feature to the item column it averages.
FEATURES = {
    "supplier_otd": "handover_on_time",
    "avg_processing_days": "seller_processing_days",
    "complaint_rate": "is_complaint",
}


def segment_suppliers(
    item_facts: DataFrame, num_segments: int = 5, num_inits: int = 3
) -> DataFrame:
    """Assign each supplier with no null features to a k-means segment, numbered by descending volume.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
    """
    profiles = item_facts.groupBy("seller_id").agg(
        F.count("*").alias("order_items"),
        *[F.avg(column).alias(feature) for feature, column in FEATURES.items()]
    )
    profiles = materialize(profiles.dropna(), "supplier-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    assembled = profiles.withColumn(
        "traits", array_to_vector(F.array(F.ln("order_items"), *FEATURES))
    )
    scaled = (
        StandardScaler(withMean=True, inputCol="traits", outputCol="features")
        .fit(assembled)
        .transform(assembled)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        return KMeans(
            k=num_segments, seed=seed, maxIter=200, tol=0.005, solver="row"
        ).fit(scaled)

    models = map_concurrently(item_facts.sparkSession, fit_kmeans, range(num_inits))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    return best_model.transform(scaled).select(
        *profiles.columns, F.lit(segment_ids)[F.col("prediction")].alias("segment")
    )
