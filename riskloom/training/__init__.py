"""Model training. Data stays on the executors; only fixed-size aggregates reach the driver."""
