"""Member graph analysis: identity resolution, co-attendance and leader influence."""
