"""Yearly member profiles and the achievements, awards and standings derived from them."""
