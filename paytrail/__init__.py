"""paytrail: marketplace seller payment reconciliation and analytics on Spark.

Load a seller's sales, payment and return reports, work out for each order
what was owed, what was paid and what is still at risk, and report on bank
settlements, returns, products, regions and charges, with month-partitioned
history for reconciling new sales against earlier payments.
"""

__version__ = "0.1.0"
