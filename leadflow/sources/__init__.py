"""sources of the lead job."""
