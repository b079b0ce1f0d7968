"""Row operators of the job: cleaning, deduplication, validation, revenue and reporting."""
