"""Feature stages, classifiers, tuning and robustness tests on top of MLlib."""
