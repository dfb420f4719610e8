"""Rating model training, persistence, scoring, tuning and evaluation."""
