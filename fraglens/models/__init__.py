"""Classifiers, cross-validation and resampling over the feature matrix."""
