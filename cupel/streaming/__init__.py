"""Structured Streaming jobs that consume the feed.

Records can arrive arbitrarily late and be redelivered any number of times, so no watermark could
safely evict state from a state store. These jobs keep their state in tables instead, where it can
be looked up by key and time, queried with SQL, and committed atomically with the job's progress.

Every job takes a `warehouse` to resume from, `max_files_per_batch`, and `interval`. Without an
interval, the job processes the available files and returns. With one, such as `1 minute`, it runs
until it is stopped.
"""
