"""User journey analytics: funnels, searches, traffic sources, pages and routes."""
