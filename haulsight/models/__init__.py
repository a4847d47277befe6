"""Models built from order history: late delivery risk, transit time, cost, volume, lane clusters and business impact."""
