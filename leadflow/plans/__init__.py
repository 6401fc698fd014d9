"""plans of the lead job."""
