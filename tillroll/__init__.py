"""tillroll: commerce analytics on Spark.

Reports, cleaning jobs, audits and streaming jobs for an online shop's raw
tables, written as lazy PySpark DataFrame plans so the same code runs on a
laptop or a large cluster.
"""

from tillroll.sources.tables import ShopTables, shop_tables

__all__ = ["ShopTables", "shop_tables"]
