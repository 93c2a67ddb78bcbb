"""Multi-step pipelines that publish tables."""
