"""policyframe: firewall configuration reporting on Apache Spark.

Stored management-API responses (object listings, access rulebase pages and
policy packages, from many servers and snapshots at once) are turned into
report tables: object inventories, ordered policy tables with inline layers
expanded and UIDs resolved to names, group membership, unused objects,
de-duplicated object catalogs, change histories and fleet statistics.

Every operator is a function from DataFrames to DataFrames built from
built-in Spark SQL expressions, so Catalyst plans the whole job and the work
is distributed over the cluster.
"""

__version__ = "0.1.0"
