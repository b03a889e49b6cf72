"""Data stewardship: quality reports, rule tables, quarantine, profiling and sampling."""
