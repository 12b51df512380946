"""Table sinks: keyed upserts, plain appends, derived-table refresh and report export."""
