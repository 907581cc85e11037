"""Analyses of the three feeds, each a lazy DataFrame-to-DataFrame function."""
