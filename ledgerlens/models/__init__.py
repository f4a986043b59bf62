"""Binary classification, probability calibration and clustering."""
