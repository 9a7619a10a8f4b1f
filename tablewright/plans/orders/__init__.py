"""The order feed and the keyed order table."""
