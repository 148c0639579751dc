"""Models trained on sales and catalogue data. Predictive models are evaluated on a time-based holdout."""
