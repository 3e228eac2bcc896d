"""The bronze, silver and gold layers."""
