"""End-to-end jobs that take folders as arguments, compose operators and write the results."""
