"""Next-day direction models: labels, folds, fitting and evaluation."""
