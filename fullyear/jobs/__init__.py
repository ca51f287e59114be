"""Jobs that read from and write to storage. All jobs are safe to rerun."""
