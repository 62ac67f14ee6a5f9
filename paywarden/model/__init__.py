"""The fraud model: labels, features, training, evaluation and persistence."""
