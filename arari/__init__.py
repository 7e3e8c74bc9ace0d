"""arari: sales, cost and gross-profit analytics over a daily logistics ledger, on Spark."""

__version__ = "0.1.0"
