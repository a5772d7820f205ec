"""NumPy steps that a task applies to one bounded shard of its rows."""
