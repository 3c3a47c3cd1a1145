"""ledgerstat: contract-call statistics for a payment ledger, built on Spark.

The package turns raw ledger feeds (contract calls, units, payment outputs,
balance updates, asset catalogue and exchange-rate ticks) into hourly and
daily inflow/outflow/usage statistics per contract and asset, hourly
snapshots of value locked, and leaderboard and time-series queries over
them. Every operator is a DataFrame -> DataFrame function; reading and
writing happen at the edges (``sources`` and ``plans.jobs``).
"""

__version__ = "0.1.0"
