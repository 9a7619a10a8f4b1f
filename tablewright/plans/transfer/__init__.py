"""Full-table transfers between storage and SQL databases."""
