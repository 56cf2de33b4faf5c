"""DataFrame operations on catalog tables: reshaping, validation, lookups, refresh, import, upgrade and documents."""
