"""The models, reports, checks, estimates, model store and incremental refresh."""
