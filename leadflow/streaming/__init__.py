"""streaming of the lead job."""
