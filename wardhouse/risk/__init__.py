"""The patient risk model: features, labels, training, scoring and evaluation."""
