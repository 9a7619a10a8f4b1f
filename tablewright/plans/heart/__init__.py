"""Heart-disease exams: cleaning, enrichment with smoking rates, and classifiers."""
