"""End-to-end jobs: ingest the feed, load boundaries, refresh scores, run the whole flow."""
