"""Inputs for modelling: trend features, sequences, labels, splits and folds."""
