"""Statistical models fitted to the fact table."""
