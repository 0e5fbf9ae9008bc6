"""DataFrame-to-DataFrame operators: word statistics, log analytics, poll
comparison, document upserts, sketches and models."""
