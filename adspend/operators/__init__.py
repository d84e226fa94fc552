"""DataFrame-to-DataFrame operators of the reporting jobs."""
