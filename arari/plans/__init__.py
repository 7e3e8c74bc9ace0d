"""End-to-end reports, trend runs, exports, forecasts and the runnable jobs."""
