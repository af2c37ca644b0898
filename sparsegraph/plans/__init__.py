"""End-to-end jobs and reports that compose the operators."""
