"""Customer analytics for retail order data on Spark.

The package turns four raw tables (customers, products, orders and order lines) into staged
views, an RFM (recency, frequency, monetary) segmentation mart, churn features, a gradient-boosted
churn model with risk bands, data-quality reports and streaming versions of the core aggregates.

Layout:

- ``sources``: declared raw schemas, readers and writers (Parquet, tables, views, JDBC).
- ``functions``: column expressions (elapsed days, cent-exact money, labels and keys).
- ``operators``: reusable DataFrame steps (staging, customer aggregates, distributed ranking,
  quality checks, connected components, stratified split, evaluation).
- ``plans``: the jobs built from them (marts, reports, the model) and their ``run_*`` entry points.
- ``streaming``: Structured Streaming jobs over the same tables.
"""

from freguesia.session import DEFAULT_AS_OF, build_session

__all__ = ["DEFAULT_AS_OF", "build_session"]
