"""linkweave: a Spark engine for building and querying page-link graphs.

It turns a wiki's page, redirect and link tables (or their MySQL dump text) into a
title-to-id map and an integer edge list, following redirects one hop, and answers
questions about the resulting graph: degrees, red links, redirect health, shortest
link paths, connected components, sorted key/value files and keyed lookups.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans it and the work runs on the executors.
"""

__all__ = ["schemas", "session"]
