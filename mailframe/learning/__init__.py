"""Models trained on the email archive. Predictive models are evaluated on held-out data."""
