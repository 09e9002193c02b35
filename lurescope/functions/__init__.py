"""Row-level column expressions that operate on a single email."""
