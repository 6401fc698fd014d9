"""operators of the lead job."""
