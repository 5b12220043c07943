"""End-to-end jobs that compose the operators into datasets."""
