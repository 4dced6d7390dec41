"""Table maintenance: incremental updates and compaction without a full rebuild."""
