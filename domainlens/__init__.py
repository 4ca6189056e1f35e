"""Domain intelligence on Spark.

Turns a vendor domain feed, recorded DNS answers, crawled home pages and a
set of lookup lists into per-domain profiles, threat and parking flags, and a
mail deliverability verdict.  Every job is a DataFrame plan: the heavy work
(grouping, joins, windows, streaming state) runs on the cluster, and Python
only assembles the plan.
"""

__all__ = ["session"]
