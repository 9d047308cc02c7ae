"""Analytics beyond the marts: technical indicators, corporate actions, market sensitivity and news co-mentions."""
