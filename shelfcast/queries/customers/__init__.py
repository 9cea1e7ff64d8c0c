"""Customer value and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import segments
from shelfcast.operators import customers
from shelfcast.operators.cleaning import drop_undated_lines
from shelfcast.plans import reports
from shelfcast.queries.inputs import demand_lines
from shelfcast.runtime import new_work_dir
from shelfcast.sources.readers import table_path


def customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases by identified customers, with line revenue."""
    return customers.customer_lines(demand_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score identified customers by recency, frequency and monetary (RFM) quintiles, and report the top 20."""
    return reports.score_customers(
        spark, table_path(data_dir, "invoice_lines"), new_work_dir(spark, "customers")
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 customers by spend, with RFM quintiles computed over all customers."""
    rfm_metrics = customers.customer_measures(demand_lines(spark, data_dir))
    return customers.top_customers(customers.quintile_scores(rfm_metrics))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and revenue share of each recency-frequency segment."""
    return customers.segment_sizes(
        customers.customer_measures(demand_lines(spark, data_dir))
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate quintile boundaries, so that ties get the same score."""
    return customers.boundary_scores(
        customers.customer_measures(drop_undated_lines(demand_lines(spark, data_dir)))
    )


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments with k-means."""
    return segments.rfm_clusters(
        customers.customer_measures(drop_undated_lines(demand_lines(spark, data_dir)))
    )
