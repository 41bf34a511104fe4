"""End-to-end plans: the training table, the encoded split, training, tuning and validation."""
