"""volscope: daily-return and volatility analytics on Spark.

From vendor daily bars, a real-time trade feed, an instrument master,
comparison requests and watchlists, volscope builds the clean bar table, daily
returns and risk profiles, decides which of two symbols is less volatile,
derives return bands and renders console and dashboard reports. Every job is
a lazy Spark DataFrame plan; see `volscope.plans.jobs` for the named jobs and
`volscope.streaming` for the continuously updated ones.
"""

__version__ = "0.1.0"
