"""Ingestion of raw publisher files: CSV, delimited text, ZIP, workbooks and JSON.

A delivery is a row with a ``file_id``, ``kind``, ``path`` and binary ``content``. An invalid file
never fails a job: it is quarantined with a status and a reason.
"""
