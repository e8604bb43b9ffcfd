"""Prediction and segmentation. Models train on data before ``Settings.cutoff`` and score the rest."""
