"""Subscription revenue and retention analytics on Spark.

The package stages CRM and billing extracts, resolves billing accounts to
companies through merge history, builds customer, subscription and calendar
dimensions with a monthly subscription fact, reports gross and net revenue
retention, and runs the project's data-quality assertions as Spark jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
