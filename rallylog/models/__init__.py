"""Jobs that fit models to the event log: ratings, predictions, clusters and anomaly scores."""
