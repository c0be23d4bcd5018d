"""Jobs that read stored tables, compose operators and write the results."""
