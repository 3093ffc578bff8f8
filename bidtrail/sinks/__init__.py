"""Writers for line files, delimited reports, per-key folders and grouped dumps."""

from bidtrail.sinks.writers import write_by_key, write_grouped, write_lines, write_report

__all__ = ["write_lines", "write_report", "write_by_key", "write_grouped"]
