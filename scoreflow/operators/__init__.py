"""DataFrame-to-DataFrame operators: roll-ups, profiles, samples, models."""
