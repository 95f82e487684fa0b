"""End-to-end jobs that read from input paths, compose operators and write the results."""
