"""Models trained on requests: browser, price, segmentation, traffic centres, client anomalies."""
