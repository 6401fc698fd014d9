"""functions of the lead job."""
