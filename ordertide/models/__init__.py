"""Models trained on orders: delivery time, customer segmentation, order volume and anomaly detection."""
