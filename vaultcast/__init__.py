"""vaultcast: retail sales analytics on Apache Spark.

Monthly sales rows of a liquor-control warehouse feed are landed, cleaned into a
hash-keyed stage table, loaded into a Data Vault and reporting marts, profiled,
turned into lag and seasonal features, forecast with a random forest, explained
with six feature-ranking methods and used to segment suppliers with k-means.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
