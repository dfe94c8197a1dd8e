"""Plans: the reports, batches, request answering and incremental merges."""
