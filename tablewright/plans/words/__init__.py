"""Word count pipelines for directories of text files."""
