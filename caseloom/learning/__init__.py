"""MLlib boosted-tree classifiers, extended with the encodings and early stopping that MLlib lacks."""
