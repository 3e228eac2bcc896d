"""Input tables, storage backends, versioned lake tables and the weather service."""
