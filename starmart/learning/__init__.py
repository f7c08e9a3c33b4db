"""Models trained on the feed: forecasting, classification, clustering and anomaly scoring."""
