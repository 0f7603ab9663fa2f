"""marketlens: order analytics for an online marketplace on Apache Spark.

Batch results over an order table and a product catalog (net and gross sales,
recent average daily orders, top-selling locations, order-to-order price
movement, data-quality audits) and streaming results over an order topic
(orders and distinct sellers per location in watermarked 5-minute event-time
windows).  Every operator is a lazy ``DataFrame -> DataFrame`` function built on
Spark SQL and Structured Streaming; I/O sits at the edges.
"""

__version__ = "0.1.0"
