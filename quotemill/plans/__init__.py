"""Multi-step pipelines: incremental refreshes, warehouse builds, gated publishing and the scheduled daily run."""
