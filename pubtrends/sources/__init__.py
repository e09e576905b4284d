"""Sources and sinks: input tables, stored pages, shards, snapshots and TSV export."""
