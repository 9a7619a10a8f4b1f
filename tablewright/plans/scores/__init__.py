"""The log of candidate classifiers' predictions on validation data."""
