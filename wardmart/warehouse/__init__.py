"""The persisted star schema: installation, full and daily loads, and storage layout."""
