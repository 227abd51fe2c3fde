"""Reports and table jobs over the shop's raw tables.

Every public function takes either a `ShopTables` bundle or a SparkSession
and the folder holding the raw Parquet tables, and returns a lazy DataFrame.
"""
