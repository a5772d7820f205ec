"""Tables that are updated incrementally, without a rebuild, by both batch and streaming jobs."""
