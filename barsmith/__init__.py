"""barsmith: minute-bar market analytics on Spark.

Clean raw minute bars, resample them, compute technical indicators, screen
entry rules, label exits, and derive trade ledgers, positions and P&L, all as
lazy DataFrame operators keyed by ticker (or account) so Spark partitions the
work.  Structured Streaming versions cover the live path.
"""

__version__ = "0.1.0"
