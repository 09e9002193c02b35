"""Pipeline stages shared by the training and retraining jobs."""
