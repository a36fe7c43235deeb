"""Generic DataFrame transformations, independent of the claims and ads domains."""
