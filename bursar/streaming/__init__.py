"""Streaming jobs that read new files from a table's folder and incrementally update warehouse tables.

A job processes the available files, stops, and returns its output table. Rerunning it on the same
warehouse resumes from its checkpoint. With `every`, it keeps running at that trigger interval.

No job uses a watermark, because a ledger must not drop late rows. Results are independent of arrival
order, batch size and restarts. `sql/<job>.sql` defines each job's expected final result.
"""
