"""Structured Streaming jobs that incrementally update tables as source files arrive.

Each job takes a stream and a dedicated directory for its tables and checkpoint. By default it
processes all available data and stops, and the next run resumes from the checkpoint. Set ``every``
to a trigger interval, such as ``"1 minute"``, to keep it running instead.

No job uses a watermark, because revisions arrive weeks late and must not be dropped.
"""
