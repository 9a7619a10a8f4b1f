"""Plans for the landing directory of used-car files."""
