"""Wine samples: staged preprocessing and champion/challenger model evaluation."""
