"""Writers: keyed tables kept as versions, snapshots, append-only histories,
CSV exports and message topics."""
