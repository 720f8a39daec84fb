"""Models trained on order data, using MLlib or plain aggregations."""
