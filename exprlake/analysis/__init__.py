"""Normalisation, quality control and models over the expression warehouse."""
