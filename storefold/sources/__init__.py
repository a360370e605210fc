"""Reading raw replicas and writing landing, published and exported tables."""
