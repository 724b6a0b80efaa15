"""Curves and classifiers trained on the logs and the location sheet."""
