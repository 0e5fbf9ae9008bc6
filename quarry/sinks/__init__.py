"""Writers: (word,count) text lines, JSON Lines, keyed document tables and
partitioned archives.  Every writer is safe to replay: output either goes to a
folder that must not exist yet, or is keyed by a batch id and committed with a
success marker."""
