"""Ship passenger data: categorical encoding and survival models."""
