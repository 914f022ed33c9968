"""Read-only reports on a source catalog, its log, its storage and its mirror."""
