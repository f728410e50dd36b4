"""Models that impute missing road attributes and detect anomalous edits."""
