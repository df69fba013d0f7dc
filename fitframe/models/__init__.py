"""Models whose training statistics are aggregated by Spark; only model-sized state is collected to the driver."""
