"""DataFrame operators: cleaning, sampling, summaries, consolidation, reports, live feed, logs, metrics and models."""
