"""Table writes: append, CSV export and the clustered layout."""
