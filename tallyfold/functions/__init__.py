"""Row-level helpers: SQL expression strings and Arrow conversions."""
