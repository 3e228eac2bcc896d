"""Reports on readings, data quality, the station network and demand."""
