"""Models trained on trip data: duration, price, monthly demand and hourly pickup patterns."""
