"""Monthly taxi and for-hire vehicle reports: cleaning, dashboards, forecasts and capacity planning."""
