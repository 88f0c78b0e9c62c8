"""Jobs built from the operators. Each ``run_*`` function takes a session and a folder of raw
tables (``raw_customers.parquet``, ``raw_products.parquet``, ``raw_orders.parquet``,
``raw_order_items.parquet``) and returns the job's result as a DataFrame."""
