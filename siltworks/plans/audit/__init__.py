"""Audits that span the claims and ad tables."""
