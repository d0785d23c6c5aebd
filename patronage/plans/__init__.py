"""End-to-end batch jobs. Each `run_` function is the entry point of one job."""
