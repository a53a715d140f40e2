"""DataFrame operators of the loyalty analysis, grouped by stage."""
