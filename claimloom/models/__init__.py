"""Statistical models. Person-level work runs in Spark; only fixed-size aggregates are collected."""
