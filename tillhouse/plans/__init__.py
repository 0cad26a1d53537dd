"""Batch jobs. Each job reads its inputs, publishes tables to a data lake and logs its run."""
