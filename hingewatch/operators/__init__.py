"""DataFrame-to-DataFrame operators: models, dashboard answers, checks."""
