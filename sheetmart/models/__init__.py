"""Statistical and ML models for routing reports, validating them and imputing missing values."""
