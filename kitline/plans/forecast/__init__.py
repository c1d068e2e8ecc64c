"""Weekly and monthly demand forecasts and their publication."""
