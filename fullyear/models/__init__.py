"""Iterative and learned alternatives to the median profile, and predictive models for the panel.

Product classes are defined in the settings, so tables with a fixed number of rows per class are
broadcast without a size check.
"""
