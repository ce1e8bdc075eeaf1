"""Standard management reports, run against the stored warehouse or directly against the source."""
