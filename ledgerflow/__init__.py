"""ledgerflow: batch and streaming analytics for payment and account activity on Spark.

The library reads raw transaction feeds, cleans and enriches them into a partitioned fact
table, builds daily customer and merchant summaries, and answers reporting, monitoring and
data-quality questions over those tables. Every step is a DataFrame transformation, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
