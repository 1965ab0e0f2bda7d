"""Table schemas, loaders, JSON Lines snapshots and table reloads."""
