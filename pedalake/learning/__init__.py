"""Predictive models. Each is trained on earlier trips, saved, and evaluated on a holdout set of later trips."""
