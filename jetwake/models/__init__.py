"""Prediction and clustering models. Predictive models train on flights before a cutoff date and score the rest."""
