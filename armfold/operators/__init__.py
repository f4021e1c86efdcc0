"""DataFrame-to-DataFrame steps of the bandit jobs."""
