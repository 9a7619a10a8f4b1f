"""Flight on-time performance data: delay distributions and samples."""
