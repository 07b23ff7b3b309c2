"""orderlake: order ingestion and sales analytics on Spark.

Raw order history, a product catalog and a stream of order files become four lake
tables (sales_reps, orders, line_items, products); jobs answer business and data-quality
questions over them. See :mod:`orderlake.jobs` for the runnable jobs.
"""
