"""Table operators: lines and totals, dimensions, series, quality checks, lookups, ledger changes."""
