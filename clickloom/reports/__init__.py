"""Daily reports on sessions, users, locations, events and products, each computed from a DataFrame of events."""
