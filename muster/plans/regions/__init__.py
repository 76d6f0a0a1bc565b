"""Region and site metrics: weekly totals, weekday turnout, visitors and approximate aggregates."""
