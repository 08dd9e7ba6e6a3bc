"""Audience analytics: sessions, first visits, identity stitching, visitor profiles and retention."""
